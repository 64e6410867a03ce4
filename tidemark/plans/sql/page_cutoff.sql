-- Kept pages of each coins_markets capture (page 1 only, the job's page limit), through the first short page.
WITH r AS (
  SELECT response_id, fetched_at, page,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END, 0)
           < TRY_CAST(params['per_page'] AS INTEGER) AS short
  FROM api_responses WHERE entity = 'coins_markets' AND page BETWEEN 1 AND 1
)
SELECT response_id, CAST(page AS INTEGER) AS page FROM (
  SELECT *, row_number() OVER w AS rk,
         coalesce(sum(CAST(short AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM r WINDOW w AS (PARTITION BY fetched_at ORDER BY page, response_id)
) WHERE rk = page AND before = 0
