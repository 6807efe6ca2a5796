"""Loading the named input tables with up-front checks.

Jobs read their inputs through :class:`Tables`, which resolves a table name to a
Parquet dataset under a root folder, a catalog table or any DataFrame (a scan of
a warehouse table or of CSV files, say) and checks that the columns a job needs
are present. A missing table or column fails at once, naming it, before any output
is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingInputError(ValueError):
    """An input table, column or setting a job needs is absent."""


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Fail by name when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s): {', '.join(missing)}")
    return df


# Columns each job reads from each input table.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchases": ("order_no", "parent_id", "purchase_ymd", "amount", "series_count", "channel"),
    "point_snapshots": ("parent_id", "snapshot_month", "points"),
    "menu_log": ("log_id", "user_seq", "menu_code", "menu_params", "visited_at", "loaded_at"),
    "menus": ("menu_code", "menu_name"),
    "materials": ("material_id", "material_name"),
    "memberships": ("contract_number", "parent_id", "user_seq", "subscriber_type", "member_status"),
    "reading_events": (
        "event_id", "member_code", "book_code", "event_day", "action", "media_format",
        "age", "age_range", "gender", "privilege_code", "loaded_at",
    ),
    "contents": ("book_code", "book_idx", "content_type", "subject"),
    "members": ("member_code", "child_id"),
    "customer_records": ("customer_id", "birth_ymd", "updated_at"),
    "contracts": ("parent_id", "child_id", "status", "org_code"),
    "labelled_profiles": ("customer_id", "source_file", "cluster"),
}


#: Keys that are text in every job, whatever type a source gives them.
TEXT_KEYS = ("parent_id", "child_id", "customer_id", "member_code", "contract_number", "contract_no", "material_id", "book_code")


class Tables:
    """Named input tables.

    ``root`` is a folder of Parquet tables (any Hadoop path), or a mapping from
    table name to a DataFrame or the name of a catalog table. Every job takes
    either in place of its folder.
    """

    def __init__(self, spark: SparkSession, root: str | Mapping[str, DataFrame | str], fmt: str = "parquet"):
        self.spark = spark
        self.sources = None if isinstance(root, str) else root
        self.root = root.rstrip("/") if isinstance(root, str) else "the given sources"
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def _load(self, name: str) -> DataFrame:
        if self.sources is None:
            return self.spark.read.format(self.fmt).load(self.path(name))
        if name not in self.sources:
            raise MissingInputError(f"no source is given for input table {name!r}")
        source = self.sources[name]
        df = self.spark.table(source) if isinstance(source, str) else source
        return df.withColumns({c: df[c].cast("string") for c in TEXT_KEYS if c in df.columns})

    def __call__(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        if name not in self._cache:
            try:
                self._cache[name] = self._load(name)
            except AnalysisException as exc:
                raise MissingInputError(f"input table {name!r} not found at {self.path(name)}") from exc
        df = self._cache[name]
        require_columns(df, name, TABLE_COLUMNS.get(name, ()) if columns is None else columns)
        return df

    def check(self, *names: str) -> None:
        """Load and check several tables, failing on the first missing one."""
        for name in names:
            self(name)
