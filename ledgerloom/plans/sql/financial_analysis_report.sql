SELECT 'records' AS section, 'gastos' AS item, 'rows' AS metric, count(*)::DOUBLE AS value FROM monthly_expenses
UNION ALL SELECT 'records', 'ingresos', 'rows', count(*) FROM monthly_revenue
UNION ALL SELECT 'records', 'mrr', 'rows', count(*) FROM monthly_mrr
UNION ALL SELECT 'category', *
FROM expense_share_by_category UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (category))))
UNION ALL SELECT 'plan', *
FROM mrr_share_by_plan UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (plan))))
UNION ALL SELECT 'trend', *
FROM trend_statistics UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (series))))
UNION ALL SELECT 'forecast', strftime(periodo, '%Y-%m'), metric, value
FROM projected_margin UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (periodo))))
