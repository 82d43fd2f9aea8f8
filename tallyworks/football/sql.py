"""DuckDB SQL that states, in the plainest form, what the football queries return. The tests compare them."""

from tallyworks.sources.sql import build_split_fields_query, build_unsigned_cast_expr


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'
                    THEN try_cast({text} AS DATE) END"""


# The views that the statements below start from.
COMMON_CTES = f"""
WITH RECURSIVE matches AS (SELECT * REPLACE ({_parse_date_sql("match_date")} AS match_date) FROM match_results),
all_goals AS (SELECT * REPLACE ({_parse_date_sql("match_date")} AS match_date) FROM goalscorers),
credited AS (
    SELECT * EXCLUDE (own_goal) FROM all_goals WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')),
sides AS (
    SELECT match_date, home_team AS team, away_team AS opponent,
           home_score AS goals_for, away_score AS goals_against, tournament
    FROM matches
    UNION ALL
    SELECT match_date, away_team, home_team, away_score, home_score, tournament FROM matches),
completed AS (
    SELECT *, goals_for::BIGINT - goals_against AS margin,
           CASE sign(margin) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS earned
    FROM sides WHERE team <> opponent AND goals_for IS NOT NULL AND goals_against IS NOT NULL),
defeats AS (
    SELECT team, opponent AS lost_to, match_date AS loss_date
    FROM sides WHERE goals_for < goals_against AND team IS NOT NULL AND match_date IS NOT NULL),
paired_goals AS (
    SELECT credited.*, tournament, country FROM credited JOIN matches USING (match_date, home_team, away_team))
"""

RESULTS_WITH_DATES = f"{COMMON_CTES} SELECT * FROM matches"

RECENT_RESULTS = f"{RESULTS_WITH_DATES} WHERE match_date >= DATE '1980-01-01'"

COMPLETED_RESULTS = """
SELECT * FROM match_results WHERE home_team <> away_team AND home_score IS NOT NULL AND away_score IS NOT NULL
"""

EURO_FINALS_RESULTS = """
SELECT * FROM match_results WHERE tournament ILIKE '%uefa euro%' AND tournament NOT ILIKE '%qualification%'
"""

TEAM_RESULTS = f"""{COMMON_CTES}
SELECT match_date, home_team AS team, away_team AS opponent,
       home_score AS goals_for, away_score AS goals_against
FROM matches WHERE home_team = 'Serbia'
UNION ALL
SELECT match_date, away_team, home_team, away_score, home_score
FROM matches WHERE away_team = 'Serbia' AND home_team IS DISTINCT FROM 'Serbia'
"""

TEAMS = f"{COMMON_CTES} SELECT DISTINCT team FROM sides WHERE team IS NOT NULL"

WORLD_CUP_PARTICIPANTS = f"{TEAMS} AND lower(tournament) = 'fifa world cup'"

TEAM_APPEARANCES = f"{COMMON_CTES} SELECT * EXCLUDE (tournament) FROM sides"

GOAL_DIFFERENCE_BY_OPPONENT = """
SELECT if(home_team = 'Serbia', away_team, home_team) AS opponent,
       sum(if(home_team = 'Serbia', 1, -1) * (coalesce(home_score, 0)::BIGINT - coalesce(away_score, 0)))::BIGINT
           AS goal_diff
FROM match_results WHERE 'Serbia' IN (home_team, away_team) GROUP BY 1
"""

BEST_AND_WORST_OPPONENTS = f"""
WITH totals AS ({GOAL_DIFFERENCE_BY_OPPONENT})
SELECT 'best' AS extreme, * FROM totals WHERE goal_diff = (SELECT max(goal_diff) FROM totals)
UNION ALL
SELECT 'worst', * FROM totals WHERE goal_diff = (SELECT min(goal_diff) FROM totals)
"""

HEAD_TO_HEAD_RECORDS = f"""{COMMON_CTES},
records AS (
    SELECT team, opponent, count(*) AS played,
           count(*) FILTER (goals_for > goals_against) AS wins,
           count(*) FILTER (goals_for = goals_against) AS draws,
           count(*) FILTER (goals_for < goals_against) AS losses,
           sum(coalesce(goals_for, 0)::BIGINT - coalesce(goals_against, 0))::BIGINT AS goal_diff
    FROM sides WHERE team <> opponent GROUP BY ALL)
SELECT *, goal_diff = max(goal_diff) OVER (PARTITION BY team) AS is_best,
          goal_diff = min(goal_diff) OVER (PARTITION BY team) AS is_worst
FROM records
"""

PAIRING_TOTALS = (
    f"SELECT team, opponent, played, goal_diff FROM ({HEAD_TO_HEAD_RECORDS})"
)

TOURNAMENT_STANDINGS = f"""{COMMON_CTES},
totals AS (
    SELECT tournament, year(match_date)::INTEGER AS match_year, team, count(*) AS played,
           sum(earned)::BIGINT AS points, sum(goals_for)::BIGINT AS goals_for,
           sum(goals_against)::BIGINT AS goals_against
    FROM completed WHERE match_date IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY tournament, match_year
                       ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::INTEGER AS place
FROM totals
"""

HOME_ADVANTAGE = f"""
SELECT tournament, country = home_team AS is_host, count(*) AS played,
       count(*) FILTER (home_score > away_score) AS home_wins, count(*) FILTER (home_score = away_score) AS draws,
       count(*) FILTER (home_score < away_score) AS away_wins, avg(home_score::BIGINT - away_score) AS avg_margin
FROM ({COMPLETED_RESULTS}) GROUP BY ALL
"""

TEAM_RECENT_FORM = f"""{COMMON_CTES}
SELECT DISTINCT team, match_date,
       count(*) OVER recent AS recent_played,
       coalesce(sum(earned) OVER recent, 0)::BIGINT AS recent_points,
       coalesce(sum(margin) OVER recent, 0)::BIGINT AS recent_goal_diff,
       (match_date - max(match_date) OVER earlier)::INTEGER AS rest_days
FROM (SELECT *, match_date - DATE '1970-01-01' AS day FROM completed WHERE match_date IS NOT NULL)
WINDOW recent AS (PARTITION BY team ORDER BY day RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY team ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

MATCH_METADATA = f"{COMMON_CTES} SELECT * EXCLUDE (home_score, away_score) FROM matches"

CREDITED_GOALS = f"{COMMON_CTES} SELECT * FROM credited"

GOALS_BY_SCORER_AND_MATCH = (
    f"{COMMON_CTES} SELECT *, count(*) AS goals FROM credited GROUP BY ALL"
)

SCORER_GOALS_PER_MATCH = f"""{COMMON_CTES}
SELECT performances.*, tournament, country
FROM (SELECT *, count(*) AS goals FROM credited GROUP BY ALL) AS performances
JOIN matches USING (match_date, home_team, away_team)
"""

HAT_TRICKS = f"""{SCORER_GOALS_PER_MATCH}
WHERE goals >= 3 AND lower(tournament) LIKE '%uefa euro%' AND lower(tournament) NOT LIKE '%qualification%'
"""

SCORER_TOTALS = f"""{COMMON_CTES}
SELECT year(match_date)::INTEGER AS match_year, tournament, country, scorer, team, count(*) AS goals
FROM paired_goals GROUP BY ALL
"""


def _top_scorers_sql(order: str) -> str:
    return f"""
    SELECT scorer, team, goals,
           dense_rank() OVER (PARTITION BY tournament, match_year ORDER BY {order})::INTEGER AS scorer_rank,
           match_year, tournament, country
    FROM ({SCORER_TOTALS})
    WHERE match_year >= 1990
      AND lower(tournament) LIKE '%fifa world cup%' AND lower(tournament) NOT LIKE '%qualification%'
    QUALIFY scorer_rank <= 2
    """


TOP_SCORERS = _top_scorers_sql("goals DESC, scorer NULLS FIRST")

TOP_SCORERS_WITH_TIES = _top_scorers_sql("goals DESC")

TOP_SCORERS_ACROSS_HOSTS = f"""{COMMON_CTES},
played AS (
    SELECT DISTINCT match_date, home_team, away_team, tournament FROM matches
    WHERE tournament ILIKE '%fifa world cup%' AND tournament NOT ILIKE '%qualification%'),
totals AS (
    SELECT tournament, year(match_date)::INTEGER AS match_year, scorer, team, count(*) AS goals
    FROM credited JOIN played USING (match_date, home_team, away_team) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY tournament, match_year ORDER BY goals DESC)::INTEGER AS scorer_rank
FROM totals QUALIFY scorer_rank <= 2
"""

SCORER_CAREERS = f"""{COMMON_CTES},
performances AS (
    SELECT *, count(*) AS scored FROM credited WHERE scorer IS NOT NULL AND match_date IS NOT NULL GROUP BY ALL),
spaced AS (
    SELECT *, match_date - lag(match_date) OVER (PARTITION BY team, scorer ORDER BY match_date) AS days
    FROM performances)
SELECT team, scorer, sum(scored)::BIGINT AS goals, count(*) AS scoring_matches,
       count(*) FILTER (scored >= 3) AS hat_tricks, min(match_date) AS first_goal_date,
       max(match_date) AS last_goal_date, nullif(max(days), 0)::INTEGER AS longest_drought_days
FROM spaced GROUP BY ALL
"""

GOAL_RESULT_RECONCILIATION = f"""{COMMON_CTES},
results AS (
    SELECT match_date, home_team, away_team, count(*) AS n, max(home_score::BIGINT + away_score) AS total
    FROM matches GROUP BY ALL),
scored AS (SELECT match_date, home_team, away_team, count(*) AS n FROM all_goals GROUP BY ALL),
compared AS (
    SELECT match_date, home_team, away_team, coalesce(results.n, 0) AS result_rows,
           coalesce(scored.n, 0) AS goal_rows, if(results.n = 1, total, NULL) AS score_total
    FROM results FULL JOIN scored USING (match_date, home_team, away_team))
SELECT *, CASE WHEN result_rows = 0 THEN 'no_result'
               WHEN result_rows > 1 THEN 'repeated_result'
               WHEN score_total IS NULL THEN 'no_score'
               WHEN goal_rows = score_total THEN 'agrees'
               WHEN goal_rows = 0 THEN 'no_goals'
               ELSE 'differs' END AS status
FROM compared WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
"""

CONFLICTING_RESULTS = f"""{COMMON_CTES}
SELECT match_date, home_team, away_team, count(*) AS result_rows,
       count(DISTINCT (home_score, away_score, tournament, country)) AS versions,
       count(DISTINCT (home_score, away_score)) > 1 AS scores_differ
FROM matches WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL HAVING versions > 1
"""

TEAM_NAME_VARIANTS = f"""{COMMON_CTES},
spellings AS (SELECT team, lower(trim(team, ' ')) AS plain, count(*) AS appearances FROM sides GROUP BY ALL),
usual AS (SELECT plain, first(team ORDER BY appearances DESC, team) AS usual_name FROM spellings GROUP BY plain)
SELECT team, appearances, usual_name FROM spellings JOIN usual USING (plain) WHERE team <> usual_name
"""


def _defeat_gaps_sql(condition: str) -> str:
    return f"""{COMMON_CTES}
    SELECT *, lag(lost_to) OVER in_order AS prev_lost_to, lag(loss_date) OVER in_order AS prev_loss_date,
           (loss_date - lag(loss_date) OVER in_order)::INTEGER AS period_days
    FROM defeats WHERE {condition}
    WINDOW in_order AS (PARTITION BY team ORDER BY loss_date, lost_to NULLS FIRST)
    """


DEFEAT_GAPS = _defeat_gaps_sql("true")

_PARTICIPANTS_SINCE_1980 = """
loss_date >= DATE '1980-01-01' AND team IN (SELECT team FROM sides WHERE lower(tournament) = 'fifa world cup')
"""

DEFEATS = f"{COMMON_CTES} SELECT * FROM defeats"

PARTICIPANT_DEFEATS = f"{DEFEATS} WHERE {_PARTICIPANTS_SINCE_1980}"

LONGEST_UNBEATEN_PERIODS = f"""
SELECT * FROM ({_defeat_gaps_sql(_PARTICIPANTS_SINCE_1980)}) WHERE period_days IS NOT NULL
ORDER BY period_days DESC, loss_date DESC, team, lost_to NULLS FIRST, prev_lost_to NULLS FIRST LIMIT 20
"""

UNBEATEN_MATCH_RUNS = f"""{COMMON_CTES},
numbered AS (
    SELECT *, count(*) FILTER (margin < 0) OVER (PARTITION BY team ORDER BY match_date, margin < 0) AS run,
              count(*) FILTER (margin < 0) OVER (PARTITION BY team) AS last_run
    FROM completed WHERE match_date IS NOT NULL)
SELECT team, count(*) AS run_length, count(*) FILTER (margin > 0) AS wins,
       min(match_date) AS first_date, max(match_date) AS last_date, run = last_run AS ongoing
FROM numbered WHERE margin >= 0 GROUP BY team, run, last_run
QUALIFY row_number() OVER (PARTITION BY team ORDER BY run_length DESC, run DESC) = 1
"""

OPPONENT_ADJUSTED_GOAL_DIFFERENCE = f"""{COMMON_CTES},
rated AS (
    SELECT DISTINCT 0 AS step, team, 0::BIGINT AS played, 0::BIGINT AS goal_diff, 0::DOUBLE AS rating
    FROM completed
    UNION ALL
    SELECT step + 1, completed.team, count(*), sum(margin)::BIGINT, (sum(margin) + sum(rating)) / (count(*) + 5)
    FROM completed JOIN rated ON rated.team = completed.opponent WHERE step < 20 GROUP BY step, completed.team)
SELECT * EXCLUDE (step) FROM rated WHERE step = 20
"""

TEAM_PAGERANK = f"""{COMMON_CTES},
teams AS (SELECT team, count(*) FILTER (margin < 0) AS losses, count(*) OVER () AS n FROM completed GROUP BY team),
scores AS (
    SELECT 0 AS step, team, losses, 1 / n AS score FROM teams
    UNION ALL
    SELECT step + 1, teams.team, teams.losses,
           0.15 / n + 0.85 * (sum(if(margin > 0, score / loser.losses, 0)) + any_value(unbeaten_score) / n)
    FROM teams JOIN completed USING (team)
    JOIN (SELECT *, sum(if(losses = 0, score, 0)) OVER () AS unbeaten_score FROM scores) AS loser
      ON loser.team = completed.opponent
    WHERE step < 20 GROUP BY step, teams.team, teams.losses, n)
SELECT team, score FROM scores WHERE step = 20
"""

TEAM_ELO_RATINGS = f"""{COMMON_CTES},
seasons AS (
    SELECT *, year(match_date)::INTEGER AS season, dense_rank() OVER (ORDER BY year(match_date)) AS number
    FROM completed WHERE match_date IS NOT NULL),
rated AS (
    SELECT DISTINCT 0 AS step, team, NULL::INTEGER AS match_year, 0::BIGINT AS played, 1500::DOUBLE AS rating
    FROM seasons
    UNION ALL
    SELECT own.step + 1, own.team, max(season), count(season),
           own.rating
           + coalesce(80 * avg((sign(margin) + 1) / 2 - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
    FROM rated AS own
    LEFT JOIN seasons ON seasons.team = own.team AND number = own.step + 1
    LEFT JOIN rated AS other ON other.team = seasons.opponent
    WHERE own.step < (SELECT max(number) FROM seasons) GROUP BY own.step, own.team, own.rating)
SELECT * EXCLUDE (step) FROM rated WHERE played > 0
"""

WIN_CHAIN_DISTANCE = f"""{COMMON_CTES},
wins AS (SELECT DISTINCT team AS winner, opponent AS loser FROM completed WHERE margin > 0),
walks AS (
    SELECT 'Serbia' AS team, 0 AS steps
    UNION
    SELECT loser, steps + 1 FROM walks JOIN wins ON winner = team
    WHERE steps < (SELECT count(DISTINCT loser) FROM wins)),
shortest AS (SELECT team, min(steps) AS steps FROM walks GROUP BY team)
SELECT teams.team, own.steps AS chain_length, min(closer.team) AS beaten_by
FROM (SELECT DISTINCT team FROM completed) AS teams
LEFT JOIN shortest AS own ON own.team = teams.team
LEFT JOIN wins ON loser = teams.team
LEFT JOIN shortest AS closer ON closer.team = winner AND closer.steps = own.steps - 1
GROUP BY ALL
"""

CONNECTED_TEAM_GROUPS = f"""{COMMON_CTES},
links AS (SELECT DISTINCT team AS one, opponent AS other FROM sides WHERE team <> opponent),
linked AS (
    SELECT team, team AS member FROM sides WHERE team IS NOT NULL
    UNION
    SELECT team, other FROM linked JOIN links ON one = member)
SELECT team, min(member) AS group_name, count(*) AS group_size FROM linked GROUP BY team
"""

_PARSED_LINES = f"""
SELECT line_id,
       CASE WHEN f IS NULL THEN 'bad_shape'
            WHEN {_parse_date_sql("f[1]")} IS NULL OR f[2] IS NULL OR f[3] IS NULL THEN 'no_key'
            ELSE 'loaded' END AS status,
       {_parse_date_sql("f[1]")} AS match_date, f[2] AS home_team, f[3] AS away_team,
       {build_unsigned_cast_expr("f[4]")} AS home_score, {build_unsigned_cast_expr("f[5]")} AS away_score, f[6] AS tournament, f[7] AS country
FROM (SELECT line_id, line, if(well_quoted AND len(f) = 7, f, NULL) AS f FROM ({build_split_fields_query("result_lines")}))
"""

MATCH_RESULTS_LOAD = (
    f"{_PARSED_LINES} WHERE line <> '' AND NOT starts_with(line, 'date,home_team,')"
)

MATCH_RESULTS_UPSERT = f"""{COMMON_CTES},
winners AS (
    SELECT * EXCLUDE (line_id, status), line_id FROM ({_PARSED_LINES}) WHERE status = 'loaded'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY match_date, home_team, away_team))
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM matches ANTI JOIN winners USING (match_date, home_team, away_team)
"""
