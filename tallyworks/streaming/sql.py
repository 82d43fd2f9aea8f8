"""DuckDB reference queries that the tests compare with each stream's output after all input is processed."""

from tallyworks.football import sql as football
from tallyworks.vehicles import sql as vehicles

UNBEATEN_PERIODS = f"""{football.COMMON_CTES},
spaced AS (
    SELECT *, loss_date - lag(loss_date) OVER (PARTITION BY team ORDER BY loss_date) AS days
    FROM defeats WHERE loss_date >= DATE '1980-01-01')
SELECT team, count(*) AS defeats, max(loss_date) AS last_loss_date,
       nullif(max(days), 0)::INTEGER AS longest_period_days,
       first(loss_date ORDER BY days DESC, loss_date DESC) FILTER (days > 0) AS period_end_date
FROM spaced GROUP BY team
"""

MODEL_SHARE_FROM_LINES = (
    f"{vehicles.VEHICLES_FROM_LINES} {vehicles.MODEL_SHARE_BY_COUNTY}"
)

HAT_TRICK_ALERTS = f"SELECT DISTINCT match_date, home_team, away_team, team, scorer FROM ({football.HAT_TRICKS})"

GOALS_WITH_MATCHES = f"{football.COMMON_CTES} SELECT * FROM paired_goals"

_MONTHLY_AGGREGATES = """
date_trunc('month', match_date)::DATE AS month_start, tournament, count(*) AS played,
sum(coalesce(home_score, 0)::BIGINT + coalesce(away_score, 0))::BIGINT AS goals
"""

MONTHLY_TOURNAMENT_TOTALS = f"""{football.COMMON_CTES}
SELECT {_MONTHLY_AGGREGATES} FROM (SELECT DISTINCT * FROM matches) WHERE match_date IS NOT NULL GROUP BY ALL
"""

# Assumes all results are available when the stream starts, so none arrive late.
CLOSED_MONTH_TOTALS = f"""{football.COMMON_CTES},
accepted AS (SELECT DISTINCT * FROM matches WHERE match_date IS NOT NULL),
months AS (SELECT count(*) AS results, max(match_date) AS newest FROM accepted GROUP BY last_day(match_date)),
believed AS (SELECT newest FROM months QUALIFY results >= greatest(2, 0.1 * avg(results) OVER ()))
SELECT {_MONTHLY_AGGREGATES} FROM accepted
WHERE last_day(match_date) + 90 < (SELECT max(newest) FROM believed) GROUP BY ALL
"""
