WITH totals AS (
  SELECT season, school, player_id, sum(rec_yds)::BIGINT AS total
  FROM $player_games
  WHERE 'receiving' IN categories
  GROUP BY ALL
), shares AS (
  SELECT *,
    if(total > 0, total / sum(greatest(total, 0)) OVER (PARTITION BY season, school), NULL) AS share
  FROM totals
)
SELECT season, school, count(*) AS receivers, sum(total)::BIGINT AS rec_yds,
  max(share) AS top_share, list_sum(max(share, 3)) AS top3_share,
  sum(share * share) AS hhi, 1 / hhi AS effective_receivers
FROM shares
GROUP BY season, school
