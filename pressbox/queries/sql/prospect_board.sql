WITH names AS (
  SELECT DISTINCT player_id, player_name FROM skill_seasons
  WHERE player_id IN (SELECT player_id FROM skill_seasons WHERE receptions > 30)
  UNION ALL BY NAME FROM player_ages
), forms AS (
  SELECT *, lower(trim(player_name, ' ')) AS spelling,
    nullif(strip_accents(spelling)
      .regexp_replace('"[^"]*"(\s+\pL)|\([^)]*\)', ' \1', 'g')
      .regexp_replace('(?:[\s,]+(?:jr|sr|ii|iii|iv|v)\.?)+[^\pL\pN]*\z', '')
      .regexp_replace('[^\pL\pN]', '', 'g'), '') AS letters
  FROM names
), fits AS (
  SELECT listed.player_name, listed.age, known.player_id, listed.spelling = known.spelling AS exact
  FROM forms AS listed JOIN forms AS known
    ON listed.spelling = known.spelling OR listed.letters = known.letters
  WHERE listed.player_id IS NULL AND known.player_id IS NOT NULL AND isfinite(listed.age)
  QUALIFY exact = max(exact) OVER (PARTITION BY listed.player_name)
), ages AS (
  SELECT player_id, min(age) AS age
  FROM (FROM fits QUALIFY count(DISTINCT player_id) OVER (PARTITION BY player_name) = 1)
  GROUP BY player_id
  HAVING count(DISTINCT age) = 1
), rated AS (
  SELECT *,
    rec_yds / nullif(team_rec_yds, 0) AS yard_share,
    if(team_rec_tds = 0, yard_share, (yard_share + rec_tds / team_rec_tds) / 2) AS dominator
  FROM $season_records
)
SELECT player_id, player_name, season AS last_season, age,
  max(dominator) OVER career AS peak_dominator,
  dominator AS final_dominator,
  breakout_season, breakout_season - season + age AS breakout_age
FROM rated JOIN ages USING (player_id) LEFT JOIN $breakout_season USING (player_id)
WINDOW career AS (PARTITION BY player_id)
QUALIFY season = max(season) OVER career
