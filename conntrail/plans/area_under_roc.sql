-- Exact ROC area per detector: tied scores are one threshold, trapezoids from (0,0).
WITH t AS (
    SELECT detector, score, count_if(good = 1)::DOUBLE AS pos, count_if(good <> 1)::DOUBLE AS neg
    FROM detector_scores WHERE score IS NOT NULL AND good IS NOT NULL GROUP BY detector, score
), c AS (
    SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
           sum(pos) OVER (PARTITION BY detector) AS p, sum(neg) OVER (PARTITION BY detector) AS n
    FROM t
    WINDOW w AS (PARTITION BY detector ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT detector, sum(neg / n * ((cum_pos - pos) + cum_pos) / (2.0 * p)) AS roc FROM c GROUP BY detector
