-- uses: debuts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY market) AS size FROM debuts WHERE market <> 'GL'
), pairs AS (
    SELECT a.market, b.market AS neighbour, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.track_id = b.track_id AND a.market <> b.market
    GROUP BY a.market, b.market, a.size, b.size
)
SELECT market,
       row_number() OVER (PARTITION BY market ORDER BY similarity DESC, neighbour)::INT AS position,
       neighbour, similarity
FROM pairs
QUALIFY position <= 5
