import datetime

import pandas as pd

from rinkcast.schemas import TEAM_GAME_LOG_SCHEMA


def log_rows(spark, rows):
    """A team game log from dicts; missing columns are NULL."""
    full = []
    for r in rows:
        d = {f.name: None for f in TEAM_GAME_LOG_SCHEMA.fields}
        d.update(r)
        if d["loaded_at"] is None:
            d["loaded_at"] = datetime.datetime(2025, 1, 1)
        full.append(tuple(d[f.name] for f in TEAM_GAME_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, TEAM_GAME_LOG_SCHEMA)


def normalized(df: pd.DataFrame, digits: int = 9) -> pd.DataFrame:
    """Rounded, type-neutral, sorted copy for multiset comparison."""
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind in "fiu" or str(out[c].dtype) in ("Int64", "Int32", "Float64"):
            out[c] = pd.to_numeric(out[c], errors="coerce").astype(float).round(digits).fillna(-1e18)
        else:
            out[c] = out[c].astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, digits: int = 9):
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right)
    a, b = normalized(left, digits), normalized(right[left.columns], digits)
    diff = (a != b)
    assert not diff.values.any(), diff.sum()[diff.sum() > 0]
