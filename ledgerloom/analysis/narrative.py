"""Generate a narrative summary of the report: conclusions, risks and recommendations."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.analysis.briefing import (
    SERIES_TITLES,
    MetricsByItem,
    collect_key_metrics,
)
from ledgerloom.analysis.outlook import REVENUE, SPEND

log = logging.getLogger(__name__)

# Takes a prompt and returns the response. Any provider's client can be wrapped to match this signature.
LanguageModel = Callable[[str], str]

# The rules flag a risk when an item's share or a series' volatility exceeds its threshold.
CONCENTRATION_THRESHOLD_PCT = 30.0
VOLATILITY_THRESHOLD_PCT = 15.0

_INSTRUCTION_PROMPT = """\
Below are the figures of a subscription business, in US dollars. Write a note for its finance team.
Put each point on its own line and begin it with CONCLUSION:, RISK: or RECOMMENDATION:.
Give at most five conclusions and three recommendations, and back each point with a figure from below.
Say which spend categories need attention and whether the forecast margin can be sustained.
"""
_REVISION_PROMPT = "This is your note on the earlier parts of the report. Revise it in the light of the part below."
_FINDING_PATTERN = re.compile(
    r"^\W*(?:\d+\W+)?(conclusion|risk|recommendation)s?[\s*_]*:[\s*_]*", re.I | re.M
)


@dataclass(frozen=True)
class Finding:
    """A `conclusion`, `risk` or `recommendation`, or `commentary` for unlabeled model output."""

    kind: str
    text: str


@dataclass(frozen=True)
class Narrative:
    """The findings for a report. `author` is either `model` or `rules`."""

    points: list[Finding]
    author: str

    def as_text(self) -> str:
        lines = [
            f"{finding.kind.capitalize()}: {finding.text}" for finding in self.points
        ]
        return "\n".join([f"Reading of the figures (by {self.author})", *lines, ""])


def generate_narrative(
    report_df: DataFrame,
    title: str,
    chunks: Iterable[str],
    model: LanguageModel | None = None,
) -> Narrative:
    """Summarize the report `chunks` with `model`, falling back to rules if it is missing, fails or returns nothing.

    The model refines its summary after each chunk, so the result covers all chunks while prompt size stays bounded.
    """
    if model:
        try:
            if findings := _parse_findings(_summarize_chunks(title, chunks, model)):
                return Narrative(findings, "model")
            log.warning("The language model gave no answer; using the fixed rules")
        except Exception:
            log.exception("The language model failed; using the fixed rules")
    return Narrative(
        list(_generate_rule_based_findings(collect_key_metrics(report_df))), "rules"
    )


def _summarize_chunks(title: str, chunks: Iterable[str], model: LanguageModel) -> str:
    summary = ""
    for chunk in chunks:
        revision_context = f"\n{_REVISION_PROMPT}\n{summary}\n" if summary else ""
        summary = model(
            f"{_INSTRUCTION_PROMPT}{revision_context}\n{title}\n\n{chunk}"
        ).strip()
        if not summary:
            break
    return summary


def _parse_findings(response: str) -> list[Finding]:
    preamble, *segments = _FINDING_PATTERN.split(response)
    pairs = [("commentary", preamble), *zip(segments[::2], segments[1::2], strict=True)]
    return [Finding(kind.lower(), text.strip()) for kind, text in pairs if text.strip()]


def _generate_rule_based_findings(
    key_metrics: dict[str, MetricsByItem],
) -> Iterator[Finding]:
    if not key_metrics["trend"]:
        yield Finding("conclusion", "There are too few months of data to show a trend.")
    yield from _generate_trend_findings(key_metrics["trend"])
    yield from _generate_share_findings(
        key_metrics["category"], "spend", "Review the largest providers in {}."
    )
    yield from _generate_share_findings(
        key_metrics["plan"], "MRR", "Follow cancellations in the {} plan closely."
    )
    yield from _generate_margin_findings(key_metrics["forecast"])


def _generate_trend_findings(trends: MetricsByItem) -> Iterator[Finding]:
    for name, trend in trends.items():
        title = SERIES_TITLES[name]
        volatility = trend["volatilidad_pct"]
        yield Finding(
            "conclusion",
            f"{title} averaged {_format_usd(trend['media_mensual'])} a month and changed by "
            f"{trend['cambio_total_pct']:+.1f}% over {trend['n_periodos']:.0f} months.",
        )
        if volatility is not None and volatility > VOLATILITY_THRESHOLD_PCT:
            yield Finding(
                "risk",
                f"{title} swings by {volatility:.1f}% a month, so its forecast is uncertain.",
            )
    if REVENUE in trends and SPEND in trends:
        growth_gap = (
            trends[SPEND]["cambio_total_pct"] - trends[REVENUE]["cambio_total_pct"]
        )
        if growth_gap > 0:
            yield Finding(
                "risk",
                f"The change in spend is {growth_gap:.1f} points above that in revenue.",
            )


def _generate_share_findings(
    shares: MetricsByItem, metric_label: str, recommendation_template: str
) -> Iterator[Finding]:
    name, top_metrics = next(iter(shares.items()), (None, {}))
    if top_metrics.get("pct") is not None:
        kind = (
            "risk" if top_metrics["pct"] > CONCENTRATION_THRESHOLD_PCT else "conclusion"
        )
        yield Finding(
            kind,
            f"{name} is the largest part of {metric_label}, at {top_metrics['pct']:.1f}%.",
        )
        yield Finding("recommendation", recommendation_template.format(name))


def _generate_margin_findings(forecast: MetricsByItem) -> Iterator[Finding]:
    margins = {
        month: row["margen_usd"]
        for month, row in forecast.items()
        if row["margen_usd"] is not None
    }
    if not margins:
        return
    month = min(margins, key=margins.get)
    if margins[month] >= 0:
        yield Finding(
            "conclusion",
            f"The forecast margin stays at or above {_format_usd(margins[month])} a month.",
        )
    else:
        shortfall = _format_usd(-margins[month])
        yield Finding(
            "risk",
            f"Forecast spend exceeds forecast revenue, by as much as {shortfall} in {month}.",
        )
        yield Finding(
            "recommendation",
            f"Cut spend or raise revenue by {shortfall} a month to break even.",
        )


def _format_usd(amount: float) -> str:
    return f"${amount:,.2f}".removesuffix(".00")
