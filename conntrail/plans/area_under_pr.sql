-- Exact PR area per detector: starts at recall 0 with the first precision, trapezoids in recall.
WITH t AS (
    SELECT detector, score, count_if(good = 1)::DOUBLE AS pos, count_if(good <> 1)::DOUBLE AS neg
    FROM detector_scores WHERE score IS NOT NULL AND good IS NOT NULL GROUP BY detector, score
), c AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
           sum(pos) OVER (PARTITION BY detector) AS p
    FROM t
    WINDOW w AS (PARTITION BY detector ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT detector, sum(pos / p * (cum_pos / (cum_pos + cum_neg)
    + CASE WHEN cum_pos - pos + cum_neg - neg = 0 THEN cum_pos / (cum_pos + cum_neg)
           ELSE (cum_pos - pos) / (cum_pos - pos + cum_neg - neg) END) / 2.0) AS pr
FROM c GROUP BY detector
