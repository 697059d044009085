"""Cleaning operators for the race calendar and the results.

Each column rule is also exposed as its own table operator, so a data team can
apply one repair at a time.  The full cleaners compute every rule in a single
projection followed by a single filter: one scan, no shuffle, and Catalyst
pushes the projection into the Parquet reader.

A rule whose column is absent from the input is skipped; other columns pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.rules import (
    date_rule,
    integer_rule,
    lap_clock,
    lap_duration,
    lap_millis,
    number_rule,
    time_rule,
)

#: Lap styles: ``"observed"`` writes the fixed-width ``HH:MM:SS`` form of the
#: published yearly files; ``"specified"`` writes ``MM:SS.t`` durations; ``"milliseconds"``
#: gives whole milliseconds as BIGINT, for comparing laps at full precision.
LAP_STYLES = {"observed": lap_clock, "specified": lap_duration, "milliseconds": lap_millis}

RACE_REQUIRED = ("raceId", "year")
RESULT_REQUIRED = ("resultId", "raceId", "driverId")


def _replace(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    present = {k: v for k, v in changes.items() if k in df.columns}
    return df.withColumns(present) if present else df


def _lap_rule(style: str):
    try:
        return LAP_STYLES[style]
    except KeyError:
        raise ValueError(f"unknown lap style {style!r}; use one of {sorted(LAP_STYLES)}") from None


# --- single-rule table operators -------------------------------------------

def require_integers(df: DataFrame, columns=RESULT_REQUIRED) -> DataFrame:
    """Keep rows whose ``columns`` all read as integers, and type them BIGINT."""
    cols = [c for c in columns if c in df.columns]
    typed = _replace(df, {c: integer_rule(c) for c in cols})
    return typed.dropna(subset=cols) if cols else typed


def default_integer(df: DataFrame, column: str = "round", default: int = -1) -> DataFrame:
    """Type ``column`` as BIGINT, using ``default`` where it does not read as one."""
    return _replace(df, {column: F.coalesce(integer_rule(column), F.lit(default).cast("long"))})


def nullable_number(df: DataFrame, column: str = "position") -> DataFrame:
    """Type ``column`` as a finite DOUBLE, null where it does not read as one."""
    return _replace(df, {column: number_rule(column)})


def normalize_text(df: DataFrame, column: str = "name") -> DataFrame:
    """Keep ``column`` as text exactly, but turn the literal ``nan`` into null."""
    return _replace(df, {column: F.nullif(F.col(column).cast("string"), F.lit("nan"))})


def require_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Keep rows whose ``column`` is a real ``yyyy-M-d`` date, typed DATE."""
    if column not in df.columns:
        return df
    return _replace(df, {column: date_rule(column)}).where(F.col(column).isNotNull())


def normalize_time(df: DataFrame, column: str = "time", default: str = "00:00:00") -> DataFrame:
    """Rewrite ``column`` as ``HH:mm:ss``; missing or invalid times become ``default``."""
    return _replace(df, {column: F.coalesce(time_rule(column), F.lit(default))})


def normalize_lap(df: DataFrame, column: str = "fastestLapTime", style: str = "observed") -> DataFrame:
    """Rewrite laps in the fixed-width form of ``style``; unreadable laps become null."""
    return _replace(df, {column: _lap_rule(style)(column)})


# --- whole-table cleaners ---------------------------------------------------

def _race_rules() -> dict[str, Column]:
    return {
        "raceId": integer_rule("raceId"),
        "year": integer_rule("year"),
        "round": F.coalesce(integer_rule("round"), F.lit(-1).cast("long")),
        "name": F.nullif(F.col("name").cast("string"), F.lit("nan")),
        "date": date_rule("date"),
        "time": F.coalesce(time_rule("time"), F.lit("00:00:00")),
    }


def _result_rules(style: str) -> dict[str, Column]:
    return {
        "resultId": integer_rule("resultId"),
        "raceId": integer_rule("raceId"),
        "driverId": integer_rule("driverId"),
        "position": number_rule("position"),
        "fastestLapTime": _lap_rule(style)("fastestLapTime"),
    }


def clean_results_columns(style: str = "observed") -> list[Column]:
    """The five clean result columns as expressions over the raw text columns."""
    return [expr.alias(name) for name, expr in _result_rules(style).items()]


def _keep_condition(df: DataFrame, required: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in required:
        if c in df.columns:
            cond = cond & F.col(c).isNotNull()
    return cond


def clean_races(races: DataFrame) -> DataFrame:
    """Validate and type the race calendar.

    Rows without a readable ``raceId``, ``year`` or ``date`` are dropped;
    ``round`` defaults to -1, ``name`` loses the literal ``nan`` and ``time``
    becomes ``HH:mm:ss`` (midnight when missing).  Nothing is de-duplicated.
    """
    cleaned = _replace(races, _race_rules())
    return cleaned.where(_keep_condition(cleaned, RACE_REQUIRED + ("date",)))


def clean_results(results: DataFrame, style: str = "observed") -> DataFrame:
    """Validate and type the results.

    Rows without readable ``resultId``, ``raceId`` and ``driverId`` are
    dropped; ``position`` becomes a nullable double and ``fastestLapTime`` the
    lap form of ``style``.  Nothing is de-duplicated.
    """
    cleaned = _replace(results, _result_rules(style))
    return cleaned.where(_keep_condition(cleaned, RESULT_REQUIRED))


# --- quarantine -------------------------------------------------------------

def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, ok in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return reason


def race_rejection_reason() -> Column:
    """The first race rule a raw row breaks (``raceId``, ``year``, ``date``); null if none."""
    return _first_failure([
        ("raceId", integer_rule("raceId").isNotNull()),
        ("year", integer_rule("year").isNotNull()),
        ("date", date_rule("date").isNotNull()),
    ])


def result_rejection_reason() -> Column:
    """The first result rule a raw row breaks (``resultId``, ``raceId``, ``driverId``); null if none."""
    return _first_failure([
        ("resultId", integer_rule("resultId").isNotNull()),
        ("raceId", integer_rule("raceId").isNotNull()),
        ("driverId", integer_rule("driverId").isNotNull()),
    ])


def rejected_race_rows(races: DataFrame) -> DataFrame:
    """The raw race rows that :func:`clean_races` drops, with the first rule each breaks."""
    return (races.withColumn("reason", race_rejection_reason())
            .where(F.col("reason").isNotNull()))


def rejected_result_rows(results: DataFrame) -> DataFrame:
    """The raw result rows that :func:`clean_results` drops, with the first rule each breaks."""
    return (results.withColumn("reason", result_rejection_reason())
            .where(F.col("reason").isNotNull()))


# --- counts -----------------------------------------------------------------

def cleaning_counts(races: DataFrame, results: DataFrame) -> DataFrame:
    """Rows each cleaner receives, keeps and drops, plus clean results with no clean race.

    Results are first reduced to one row per raw race id (partial aggregation
    on the map side, so a race holding a large share of all results costs
    nothing extra), and only those per-race counts meet the race ids.
    """
    race_flags = races.select(race_rejection_reason().isNull().alias("kept"))
    race_row = race_flags.agg(
        F.lit("races").alias("dataset"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if("kept").alias("rows_kept"),
        F.lit(None).cast("long").alias("orphan_results"),
    )
    clean_ids = clean_races(races).select("raceId").distinct().withColumn("known", F.lit(True))
    per_race = (
        results.select(integer_rule("raceId").alias("raceId"),
                       result_rejection_reason().isNull().alias("kept"))
        .groupBy("raceId")
        .agg(F.count(F.lit(1)).alias("n_in"), F.count_if("kept").alias("n_kept"))
    )
    result_row = (
        per_race.join(clean_ids, "raceId", "left")
        .agg(
            F.lit("results").alias("dataset"),
            F.coalesce(F.sum("n_in"), F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce(F.sum("n_kept"), F.lit(0)).cast("long").alias("rows_kept"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n_kept"))), F.lit(0))
            .cast("long").alias("orphan_results"),
        )
    )
    return (
        race_row.unionByName(result_row)
        .select("dataset", "rows_in", "rows_kept",
                (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
                "orphan_results")
    )
