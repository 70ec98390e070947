-- Best (highest) and worst (lowest) detector per metric; ties to the first name.
WITH v AS (
    SELECT detector, 'roc' AS metric, roc AS value FROM (@area_under_roc)
    UNION ALL
    SELECT detector, 'pr', pr FROM (@area_under_pr)
)
SELECT metric, 'best' AS pick, arg_min(detector, (-value, detector)) AS detector, max(value) AS value FROM v GROUP BY metric
UNION ALL
SELECT metric, 'worst', arg_min(detector, (value, detector)), min(value) FROM v GROUP BY metric
