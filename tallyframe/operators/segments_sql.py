"""DuckDB statements of what the survey cleaning and standardisation return."""

from ..sources.schemas import SURVEY_ANSWER_COLUMNS

_CLEANED = ",\n    ".join(
    ["PUF_ID", "CASE WHEN sample < 0 THEN NULL ELSE sample END AS sample", "finalwt"]
    + [
        f"CASE WHEN {c} < 0 OR {c} < 1 OR {c} > 4 THEN NULL ELSE {c} END AS {c}"
        if c == "ABSORBSHOCK"
        else f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}"
        for c in SURVEY_ANSWER_COLUMNS
    ]
)

_CLEAN = f"""
WITH clean AS (
    SELECT
    {_CLEANED}
    FROM survey_responses
),
complete AS (
    SELECT PUF_ID, finalwt, FWBscore, SAVEHABIT, SUBKNOWL1, SCFHORIZON FROM clean
    WHERE FWBscore IS NOT NULL AND SAVEHABIT IS NOT NULL AND SUBKNOWL1 IS NOT NULL
      AND SCFHORIZON IS NOT NULL
)
"""

SURVEY_CLEAN_SQL = _CLEAN + "SELECT * FROM clean"

SURVEY_COMPLETE_CASES_SQL = _CLEAN + "SELECT * FROM complete"

_FEATURES = ["FWBscore", "SAVEHABIT", "SUBKNOWL1", "SCFHORIZON"]

STANDARDIZE_FEATURES_SQL = _CLEAN + (
    ", stats AS (SELECT "
    + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
        for c in _FEATURES
    )
    + " FROM complete)\nSELECT PUF_ID, "
    + ", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in _FEATURES)
    + " FROM complete, stats"
)
