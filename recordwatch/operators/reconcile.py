"""Reconcile recomputed record labels with stored markers: actions, fix statements, repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordwatch.functions.markers import is_marked, markers_differ

METRIC_MARKER_COLUMNS = {
    "single": "regional_single_record",
    "average": "regional_average_record",
}


def _non_empty(c: Column) -> Column:
    # NULL stays NULL here on purpose: a NULL label never triggers an action.
    return F.rtrim(c) != F.lit("")


def action(metric: str, stored: Column, calculated: Column) -> Column:
    """'<metric>: add c', '<metric>: replace s with c', '<metric>: remove s', or NULL."""
    s_set, c_set = _non_empty(stored), _non_empty(calculated)
    return (
        F.when(
            s_set & c_set & markers_differ(stored, calculated),
            F.concat(F.lit(f"{metric}: replace "), stored, F.lit(" with "), calculated),
        )
        .when(~s_set & c_set, F.concat(F.lit(f"{metric}: add "), calculated))
        .when(s_set & ~c_set, F.concat(F.lit(f"{metric}: remove "), stored))
    )


def marker_actions(labelled: DataFrame) -> DataFrame:
    """Add ``single_action`` and ``average_action``."""
    return labelled.withColumns(
        {
            f"{m}_action": action(m, F.col(f"stored_{m}"), F.col(f"calculated_{m}"))
            for m in ("single", "average")
        }
    )


def fix_statement(metric: str, stored: Column, calculated: Column, result_id: Column) -> Column:
    """The UPDATE text that repairs one metric's marker of one result, or ''."""
    column = METRIC_MARKER_COLUMNS[metric]
    c_set = _non_empty(calculated)
    id_text = result_id.cast("string")
    return (
        F.when(
            c_set & markers_differ(stored, calculated),
            F.concat(
                F.lit(f"UPDATE results SET {column} = '"), calculated,
                F.lit("' WHERE id = "), id_text, F.lit("; "),
            ),
        )
        .when(
            ~c_set & _non_empty(stored),
            F.concat(F.lit(f"UPDATE results SET {column} = NULL WHERE id = "), id_text, F.lit("; ")),
        )
        .otherwise(F.lit(""))
    )


def fix_statements(labelled: DataFrame) -> DataFrame:
    """Add ``Query``: the single statement followed by the average statement."""
    rid = F.col("results_id")
    return labelled.withColumn(
        "Query",
        F.concat(
            fix_statement("single", F.col("stored_single"), F.col("calculated_single"), rid),
            fix_statement("average", F.col("stored_average"), F.col("calculated_average"), rid),
        ),
    )


def disagrees(metric: str) -> Column:
    """Stored and calculated marker differ (collation-aware); a NULL label never differs."""
    return F.coalesce(
        markers_differ(F.col(f"stored_{metric}"), F.col(f"calculated_{metric}")), F.lit(False)
    )


def inconsistencies(audit: DataFrame) -> DataFrame:
    """Audit rows whose stored markers disagree with the recomputed ones on either metric."""
    return audit.where(disagrees("single") | disagrees("average"))


def marker_fixes(audit: DataFrame) -> DataFrame:
    """Per disagreeing result: which metrics change and their new stored values (NULL for '')."""
    return inconsistencies(audit).select(
        F.col("results_id").alias("id"),
        disagrees("single").alias("fix_single"),
        F.nullif(F.col("calculated_single"), F.lit("")).alias("new_single"),
        disagrees("average").alias("fix_average"),
        F.nullif(F.col("calculated_average"), F.lit("")).alias("new_average"),
    )


def apply_marker_fixes(results: DataFrame, fixes: DataFrame) -> DataFrame:
    """Results with fixed markers; untouched rows and agreeing metrics keep their stored text."""
    cols = results.columns
    joined = results.join(fixes, "id", "left")
    replaced = {
        "regional_single_record": F.when(F.col("fix_single"), F.col("new_single")).otherwise(
            F.col("regional_single_record")
        ),
        "regional_average_record": F.when(F.col("fix_average"), F.col("new_average")).otherwise(
            F.col("regional_average_record")
        ),
    }
    return joined.withColumns(replaced).select(*cols)


def marker_changes(current: DataFrame, fixes: DataFrame) -> DataFrame:
    """Rows of ``current`` whose markers the fixes change: (id, old_single, old_average, new_single, new_average)."""
    joined = current.select("id", "regional_single_record", "regional_average_record").join(
        fixes, "id"
    )
    new_single = F.when(F.col("fix_single"), F.col("new_single")).otherwise(
        F.col("regional_single_record")
    )
    new_average = F.when(F.col("fix_average"), F.col("new_average")).otherwise(
        F.col("regional_average_record")
    )
    changed = ~new_single.eqNullSafe(F.col("regional_single_record")) | ~new_average.eqNullSafe(
        F.col("regional_average_record")
    )
    return joined.where(changed).select(
        "id",
        F.col("regional_single_record").alias("old_single"),
        F.col("regional_average_record").alias("old_average"),
        new_single.alias("new_single"),
        new_average.alias("new_average"),
    )


def has_marker(single: Column, average: Column) -> Column:
    """True when either stored marker is non-empty."""
    return is_marked(single) | is_marked(average)
