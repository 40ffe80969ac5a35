"""Cleaning of the raw audit log and load-quality reports.

Every step is a narrow, per-row projection or filter, so cleaning streams
through the scan without a shuffle and works unchanged on a streaming
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import hours_between, parse_day_first


def nullify_sentinels(df: DataFrame, tokens: tuple[str, ...] = ("?",)) -> DataFrame:
    """Turn a whole cell equal to a missing-marker token into null, in every text column.

    No trimming: ``' ? '`` and the empty string stay values.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_corrupt_states(df: DataFrame, state_col: str = "incident_state",
                        bad: tuple[str, ...] = ("-100",)) -> DataFrame:
    """Drop events in a corrupt state; events with a missing state are kept."""
    s = F.col(state_col)
    return df.filter(s.isNull() | ~s.isin(*bad))


def parse_timestamps(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Parse day-first time text into ``timestamp_ntz``; invalid text becomes null."""
    return df.withColumns({c: parse_day_first(F.col(c)) for c in cols})


def presence_flags(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Add ``has_<col>`` = 1 when the column is not null, else 0."""
    return df.withColumns({f"has_{c}": F.col(c).isNotNull().cast("int") for c in cols})


def clean_event_log(raw: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing markers to null, corrupt states dropped, times parsed, presence flags added.

    The corrupt-state test runs on the raw text, before the missing-marker
    pass, so a missing state is never mistaken for a corrupt one.
    """
    kept = drop_corrupt_states(raw, cfg.state_col, cfg.corrupt_states)
    cleaned = nullify_sentinels(kept, cfg.missing_tokens)
    cleaned = parse_timestamps(cleaned, cfg.time_cols)
    return presence_flags(cleaned, cfg.sparse_cols)


def log_profile(raw: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and tickets of the raw log before and after dropping corrupt rows (one row)."""
    case = F.col(cfg.case_col)
    corrupt = F.col(cfg.state_col).isin(*cfg.corrupt_states)
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(case).alias("raw_tickets"),
        F.count_if(F.coalesce(corrupt, F.lit(False))).alias("corrupt_rows"),
        F.count_distinct(F.when(~F.coalesce(corrupt, F.lit(False)), case)).alias("kept_tickets"),
    ).select(
        "raw_rows", "raw_tickets", "corrupt_rows",
        (F.col("raw_rows") - F.col("corrupt_rows")).alias("kept_events"),
        "kept_tickets",
    )


def duplicate_audit_rows(raw: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audit updates (ticket, update counter) exported more than once, with their copy count."""
    return (
        raw.groupBy(cfg.case_col, cfg.order_col)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(cfg.state_col).alias(cfg.state_col))
        .filter(F.col("copies") > 1)
    )


def late_event_report(raw: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per load day: rows loaded, rows without a valid update time, late rows and worst lateness."""
    upd = parse_day_first(F.col(cfg.event_time_col))
    loaded = F.col(cfg.load_time_col)
    lateness = hours_between(upd, loaded)
    return (
        raw.select(F.to_date(loaded).alias("load_date"), lateness.alias("lateness"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness").isNull()).alias("unparsed_rows"),
            F.count_if(F.col("lateness") > 24.0).alias("late_rows"),
            F.max("lateness").alias("max_lateness_hours"),
        )
    )
