"""Reference SQL for the feature jobs, for checking them with an embedded SQL engine.

Each constant states in plain SQL what the matching job in ``features`` returns,
over views named after the stored tables.
"""

from __future__ import annotations

from rinkcast.schemas import BASE_STATS, ROLLING_STATS, WINDOWS


def _clean(stat: str) -> str:
    return f"CASE WHEN isnan(CAST({stat} AS DOUBLE)) THEN NULL ELSE CAST({stat} AS DOUBLE) END"


def _rolling_select(order: str) -> str:
    cleaned = ",\n    ".join(f"{_clean(s)} AS v_{s}" for s in ROLLING_STATS)
    means = []
    for n in WINDOWS:
        frame = (f"(PARTITION BY team_id ORDER BY {order} "
                 f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)")
        for s in ROLLING_STATS:
            means.append(
                f"CASE WHEN team_id IS NOT NULL AND COUNT(v_{s}) OVER {frame} = {n} "
                f"THEN AVG(v_{s}) OVER {frame} END AS {s}_avg{n}")
    body = ",\n  ".join(means)
    return (f"WITH cleaned AS (\n  SELECT *,\n    {cleaned}\n  FROM team_game_log\n)\n"
            f"SELECT game_id, game_date, team_id, team_name,\n  {body}\nFROM cleaned")


# Prior 5- and 10-game means per team, ordered by game id then load time.
ROLLING_FEATURES_SQL = _rolling_select("game_id, loaded_at")

# The same means ordered by game date, undated rows last.
ROLLING_BY_DATE_SQL = _rolling_select("game_date NULLS LAST, game_id, loaded_at")


def _model_sql() -> str:
    means = [f"{s}_avg{n}" for n in WINDOWS for s in ROLLING_STATS]
    home = [f"h.{c} AS home_{c}" for c in BASE_STATS]
    home += [f"h.{c} AS home_rolling_{c}" for c in means] + ["h.rn AS home_rolling_team_row_number"]
    away = [f"a.{c} AS away_{c}" for c in BASE_STATS]
    away += [f"a.{c} AS away_rolling_{c}" for c in means] + ["a.rn AS away_rolling_team_row_number"]
    diffs = [f"h.{s}_avg{n} - a.{s}_avg{n} AS matchup_{s}_avg{n}"
             for s in ROLLING_STATS for n in WINDOWS]
    cleaned = ", ".join(f"{_clean(c)} AS {c}" if c in (
        "shots_for", "shots_against", "faceoff_win_pct", "power_play_pct",
        "penalty_kill_pct", "point_pct") else c for c in BASE_STATS)
    return f"""
WITH rolled AS ({ROLLING_FEATURES_SQL}),
log AS (SELECT game_id, game_date, loaded_at, {cleaned} FROM team_game_log),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY team_id NULLS LAST, loaded_at) - 1 AS rn
  FROM log),
sides AS (SELECT * FROM ranked WHERE rn < 2),
joined AS (
  SELECT s.*, {", ".join("r." + m for m in means)}
  FROM sides s LEFT JOIN rolled r
    ON s.game_id IS NOT DISTINCT FROM r.game_id AND s.team_id IS NOT DISTINCT FROM r.team_id
   AND s.team_name IS NOT DISTINCT FROM r.team_name AND s.game_date IS NOT DISTINCT FROM r.game_date),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY game_id) AS n_rows,
                   COUNT(DISTINCT rn) OVER (PARTITION BY game_id) AS n_sides FROM joined),
ok AS (SELECT * FROM counted WHERE n_rows = 2 AND n_sides = 2)
SELECT h.game_id, {", ".join(home)}, {", ".join(away)}, {", ".join(diffs)}
FROM ok h JOIN ok a ON h.game_id = a.game_id AND h.rn = 0 AND a.rn = 1
"""


# One matchup row per game: lower team id as home, both sides' means, differences.
MODEL_DATA_SQL = _model_sql()


def _current_form_sql() -> str:
    cleaned = ",\n    ".join(f"{_clean(s)} AS v_{s}" for s in ROLLING_STATS)
    means = []
    for n in WINDOWS:
        for s in ROLLING_STATS:
            means.append(f"CASE WHEN COUNT(v_{s}) FILTER (WHERE rn <= {n}) = {n} "
                         f"THEN AVG(v_{s}) FILTER (WHERE rn <= {n}) END AS {s}_avg{n}")
    return f"""
WITH cleaned AS (SELECT *, {cleaned} FROM team_game_log WHERE team_id IS NOT NULL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY game_id DESC, loaded_at DESC) AS rn
           FROM cleaned)
SELECT team_id, COUNT(*) AS games, MAX(game_id) AS last_game_id,
  {", ".join(means)}
FROM ranked GROUP BY team_id
"""


# Each team's means over its latest 5 and 10 logged games, including the last one.
TEAM_CURRENT_FORM_SQL = _current_form_sql()
