WITH counts AS (
    SELECT detector, count(*)::BIGINT AS rows_used, count_if(good = 1)::BIGINT AS positives,
           count_if(good <> 1)::BIGINT AS negatives
    FROM detector_scores WHERE score IS NOT NULL AND good IS NOT NULL GROUP BY detector
), a AS (
    SELECT * FROM (@area_under_roc) JOIN (@area_under_pr) USING (detector)
)
SELECT detector, rows_used, positives, negatives, roc, pr,
       CAST(row_number() OVER (ORDER BY roc DESC, detector) AS INTEGER) AS roc_rank
FROM counts JOIN a USING (detector)
