"""Schema constraint checks. Each returns its violations, so valid tables yield no rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import is_disallowed
from hearthlake.operators.frames import union_all
from hearthlake.quality.groups import find_duplicate_groups, with_labels
from hearthlake.schema import BASE_TABLES, DOMAINS, IDENTITY_COLUMNS, TABLES


def check_primary_keys(
    db: Database, tables: Collection[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return primary keys that contain a null or are duplicated, including by identical rows."""
    groups = find_duplicate_groups(
        db, [(name, TABLES[name].key) for name in tables], with_nulls=True
    )
    return groups.select(
        "table_name",
        F.get("values", 0).cast("bigint").alias("key_1"),
        F.get("values", 1).cast("bigint").alias("key_2"),
        F.when(F.col("has_null"), "null_key")
        .otherwise("duplicate_key")
        .alias("violation"),
        "row_cnt",
        "distinct_rows",
    )


def check_unique(
    db: Database, tables: Collection[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return values of unique columns shared by multiple distinct rows. Nulls are ignored."""
    column_sets = [
        (name, [column]) for name in tables for column in TABLES[name].unique
    ]
    _require_rules(column_sets, "unique column", tables)
    groups = find_duplicate_groups(db, column_sets, with_nulls=False)
    return groups.filter(F.col("distinct_rows") > 1).select(
        "table_name",
        F.col("columns").alias("column_name"),
        F.col("values")[0].alias("shared_value"),
        F.col("distinct_rows").alias("row_cnt"),
    )


def check_domains(
    db: Database, tables: Collection[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return ratings and listing statuses outside their allowed values. Nulls are ignored."""
    domains = [domain for domain in DOMAINS if domain.table in tables]
    _require_rules(domains, "restricted column", tables)
    violations = union_all(
        db[domain.table]
        .filter(is_disallowed(domain.column, domain.allowed))
        .select(
            F.lit(domain.table).alias("table_name"),
            F.lit(domain.column).alias("column_name"),
            F.col(IDENTITY_COLUMNS[domain.table]).alias("row_id"),
            F.col(domain.column).cast("string").alias("bad_value"),
        )
        for domain in domains
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_cnt"))


def check_foreign_keys(
    db: Database, tables: Collection[str] = tuple(BASE_TABLES)
) -> DataFrame:
    """Return non-null foreign key values that have no parent row, with a row count for each.

    Each table is scanned once for all its foreign keys, and values are aggregated before the join.
    """
    fks_by_table = {name: fks for name in tables if (fks := db.links(table=name))}
    _require_rules(fks_by_table, "foreign key", tables)

    def unpivot_foreign_keys(name: str) -> DataFrame:
        fk_structs = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                F.col(fk.column).alias("missing_id"),
                F.lit(fk.parent).alias("parent_table"),
            )
            for fk in fks_by_table[name]
        )
        return db[name].select(F.inline(F.array(*fk_structs))).dropna()

    references = union_all(unpivot_foreign_keys(name) for name in fks_by_table)
    reference_counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("row_cnt")
    )
    parent_keys = union_all(
        db.ids(parent, "missing_id").withColumn("parent_table", F.lit(parent))
        for parent in sorted({fk.parent for fks in fks_by_table.values() for fk in fks})
    )
    return reference_counts.join(parent_keys, parent_keys.columns, "left_anti").select(
        *reference_counts.columns
    )


def _require_rules(rules: Collection, kind: str, tables: Collection[str]) -> None:
    """Raise if no rules apply, since the empty result would look like a passing check."""
    if not rules:
        raise ValueError(f"There is no {kind} in {', '.join(tables)}")


def next_ids(db: Database) -> DataFrame:
    """Return the next id for each identity column, computed from the data alone as max + 1."""
    labels = [
        (name, column)
        for name, column in IDENTITY_COLUMNS.items()
        if name in BASE_TABLES
    ]
    ids = union_all(
        db.ids(name, "id").withColumn("set_no", F.lit(set_no))
        for set_no, (name, _) in enumerate(labels)
    )
    next_ids_df = ids.groupBy("set_no").agg((F.max("id") + 1).alias("next_id"))
    return with_labels(next_ids_df, labels, "table_name", "column_name").fillna(1)
