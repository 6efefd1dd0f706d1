"""Daily pipeline: run extract, transform and analysis individually or in sequence."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from ledgerloom.analysis.narrative import LanguageModel
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.plans.analysis import run_analysis
from ledgerloom.plans.extract import extract
from ledgerloom.plans.transform import transform
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("extract", "transform", "analysis")
ALL = "all"


class RunFailedError(RuntimeError):
    """Raised when a run fails before completing all of its steps."""


@dataclass(frozen=True)
class DailyRun:
    """Pipeline runner in which each step reads the previous step's output and overwrites its own tables.

    Steps are safe to rerun, so a failed run can resume from the failed step. Data quality failures are
    reported but only stop the run if `gate` is set. `announce` is called with the final status message.
    """

    warehouse: Warehouse
    delivery: Delivery | None = None
    period: Period = REPORTING_PERIOD
    gate: bool = False
    keep_open_ended: bool = False
    language_model: LanguageModel | None = None
    retries: int = 2
    retry_wait_seconds: float = 30.0
    announce: Callable[[str], None] = log.info

    def run(self, step: str = ALL) -> None:
        """Run one step or all of them. Raises `RunFailedError` once a step has exhausted its retries."""
        if step not in (*STEPS, ALL):
            raise ValueError(
                f"Unknown step {step!r}; choose from {', '.join(STEPS)} or {ALL}"
            )
        steps = STEPS if step == ALL else (step,)
        if "extract" in steps and self.delivery is None:
            raise ValueError("The extract step needs a delivery")
        step_fns = {
            "extract": self._extract,
            "transform": self._transform,
            "analysis": self._analyse,
        }
        try:
            for name in steps:
                self._attempt(name, step_fns[name])
        except RunFailedError as error:
            self.announce(f"Finance run failed: {error}")
            raise
        self.announce(
            f"Finance run completed: {', '.join(steps)}; results are in {self.warehouse.root}"
        )

    def _attempt(self, name: str, step_fn: Callable[[], None]) -> None:
        for retries_left in range(self.retries, -1, -1):
            log.info("Starting %s", name)
            try:
                return step_fn()
            except RunFailedError:
                raise
            except Exception as error:
                if not retries_left:
                    raise RunFailedError(f"{name}: {error}") from error
                log.warning(
                    "%s failed, trying again in %g s: %s",
                    name,
                    self.retry_wait_seconds,
                    error,
                )
                time.sleep(self.retry_wait_seconds)

    def _extract(self) -> None:
        extract(self.delivery, self.warehouse)

    def _transform(self) -> None:
        build = transform(self.warehouse, self.period, self.gate, self.keep_open_ended)
        if self.gate and build.failed_checks:
            # Not retryable: the same data would fail the same checks.
            raise RunFailedError(
                f"transform: checks failed on {', '.join(sorted(build.failed_checks))}"
            )

    def _analyse(self) -> None:
        run_analysis(self.warehouse, self.language_model)
