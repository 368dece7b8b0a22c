"""The model store: versioned model copies kept as tables.

* ``model_versions``: one row per saved copy, with ``complete`` true only
  for copies that were fully written.
* ``model_terms``: non-zero parameters ``(version_id, label, feature, value)``.
* ``model_classes``: per-class row counts ``(version_id, label, n_rows)``.
* ``model_arrays`` (perceptron only): ``(version_id, name, row, packed)``, each block of
  numbers as little-endian doubles, which is far faster to write than an array.
* ``model_settings``: the feature settings that versions were trained on, stop
  lists included. Versions with the same settings share one row.

Writes are append-only: a new version writes its parameters first and its
``model_versions`` row last, so a crash leaves parameters that no version
row points to and readers never see a half-written copy. Readers always pick
the newest complete copy.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from mailsift.functions.dense import packed_doubles, unpacked_doubles
from mailsift.operators.featurize import Featurizer

VERSIONS_SCHEMA = (
    "version_id bigint, model_name string, kind string, version bigint, classes array<string>, "
    "num_features int, alpha double, intercept double, rows_seen bigint, last_batch_id bigint, "
    "saved_at timestamp, complete boolean, settings_id string"
)
TERMS_SCHEMA = "version_id bigint, label string, feature int, value double"
CLASSES_SCHEMA = "version_id bigint, label string, n_rows bigint"
ARRAYS_SCHEMA = "version_id bigint, name string, row int, values array<double>, packed binary"
SETTINGS_SCHEMA = ("settings_id string, first_stop_words array<string>, second_stop_words array<string>, "
                   "num_features int, normalize boolean")


def latest_complete(versions: DataFrame) -> DataFrame:
    """Per model, the copy to load: highest complete version, then latest
    ``saved_at``, then larger ``version_id``. One aggregation, no sort."""
    order = F.struct("version", "saved_at", "version_id")
    best = F.max_by(F.struct(*[F.col(c) for c in versions.columns]), order)
    return (
        versions.filter(F.col("complete"))
        .groupBy("model_name")
        .agg(best.alias("b"))
        .select("b.*")
    )


def latest_versions_report(versions: DataFrame) -> DataFrame:
    return latest_complete(versions).select(
        "model_name", "version", "version_id", "kind", "rows_seen", "last_batch_id", "saved_at"
    )


def audit(versions: DataFrame, terms: DataFrame, classes: DataFrame) -> DataFrame:
    """Per ``(model_name, version)``: copies, complete copies, and the term
    and class rows of the copy a reader would load."""
    complete = F.col("complete")
    per_version = versions.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.max_by(
            F.when(complete, F.col("version_id")),
            F.when(complete, F.struct("saved_at", "version_id")),
        ).alias("chosen_id"),
    )
    n_terms = terms.groupBy("version_id").agg(F.count(F.lit(1)).alias("n_terms"))
    n_classes = classes.groupBy("version_id").agg(F.count(F.lit(1)).alias("n_classes"))
    chosen = F.col("chosen_id")
    return (
        per_version.join(n_terms, chosen == n_terms.version_id, "left")
        .drop("version_id")
        .join(n_classes, chosen == n_classes.version_id, "left")
        .select(
            "model_name",
            "version",
            "n_copies",
            "n_complete",
            F.when(chosen.isNotNull(), F.coalesce("n_terms", F.lit(0))).cast("bigint").alias("n_terms"),
            F.when(chosen.isNotNull(), F.coalesce("n_classes", F.lit(0))).cast("bigint").alias("n_classes"),
            (F.col("n_complete") > 0).alias("usable"),
        )
    )


@dataclass
class ModelStore:
    """Paths of the store tables; read-only stores may be single files.

    Copies saved through a store with ``features`` carry these settings, so that a
    scorer needs only the model's name (``features_of``).
    """

    spark: SparkSession
    versions_path: str
    terms_path: str
    classes_path: str
    arrays_path: str | None = None
    settings_path: str | None = None
    features: Featurizer | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ModelStore:
        """The store kept as ``<data_dir>/model_*.parquet`` files."""
        d = data_dir.rstrip("/")
        return cls(spark, f"{d}/model_versions.parquet", f"{d}/model_terms.parquet",
                   f"{d}/model_classes.parquet", None)

    @classmethod
    def at(cls, spark: SparkSession, root: str, features: Featurizer | None = None) -> ModelStore:
        """A writable store of Parquet folders under ``root``."""
        r = root.rstrip("/")
        return cls(spark, f"{r}/model_versions", f"{r}/model_terms", f"{r}/model_classes",
                   f"{r}/model_arrays", f"{r}/model_settings", features)

    def _read(self, path: str | None, schema: str) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], schema)
        return read_or_empty(self.spark, path, schema)

    def versions(self) -> DataFrame:
        return self._read(self.versions_path, VERSIONS_SCHEMA)

    def terms(self) -> DataFrame:
        return self._read(self.terms_path, TERMS_SCHEMA)

    def classes(self) -> DataFrame:
        return self._read(self.classes_path, CLASSES_SCHEMA)

    def arrays(self) -> DataFrame:
        """``version_id, name, row, values``. Stores may also hold blocks written as arrays."""
        stored = self._read(self.arrays_path, ARRAYS_SCHEMA)
        return stored.select("version_id", "name", "row", F.coalesce("values", unpacked_doubles("packed")).alias("values"))

    def latest(self) -> DataFrame:
        return latest_versions_report(self.versions())

    def audit(self) -> DataFrame:
        return audit(self.versions(), self.terms(), self.classes())

    def latest_copy(self, model_name: str) -> Row | None:
        """The ``model_versions`` row of the copy to load (one row)."""
        rows = latest_complete(self.versions().filter(F.col("model_name") == model_name)).collect()
        return rows[0] if rows else None

    def require(self, model_name: str) -> Row:
        row = self.latest_copy(model_name)
        if row is None:
            raise LookupError(f"no complete version of model {model_name!r}")
        return row

    def version_terms(self, version_id: int) -> DataFrame:
        return self.terms().filter(F.col("version_id") == F.lit(version_id).cast("bigint"))

    def version_classes(self, version_id: int) -> DataFrame:
        return self.classes().filter(F.col("version_id") == F.lit(version_id).cast("bigint"))

    def version_arrays(self, version_id: int) -> DataFrame:
        return self.arrays().filter(F.col("version_id") == F.lit(version_id).cast("bigint"))

    def write_parameters(self, terms: DataFrame | None = None, class_rows: DataFrame | None = None,
                         arrays: DataFrame | None = None) -> None:
        """Write parameters of copies not yet visible. Every frame carries
        ``version_id``: ``terms`` has ``label, feature, value``; ``class_rows``
        has ``label, n_rows``; ``arrays`` has ``name, row`` and ``values`` or, already
        as bytes, ``packed``."""
        if terms is not None:
            terms.select(F.col("version_id").cast("bigint"), F.col("label").cast("string"),
                         F.col("feature").cast("int"), F.col("value").cast("double")).write.mode("append").parquet(
                self.terms_path)
        if class_rows is not None:
            class_rows.select(F.col("version_id").cast("bigint"), F.col("label").cast("string"),
                              F.col("n_rows").cast("bigint")).write.mode("append").parquet(self.classes_path)
        if arrays is not None:
            if self.arrays_path is None:
                raise ValueError("this store cannot hold model arrays")
            packed = F.col("packed") if "packed" in arrays.columns else packed_doubles("values").alias("packed")
            arrays.select(F.col("version_id").cast("bigint"), "name", F.col("row").cast("int"),
                          packed).write.mode("append").option("parquet.enable.dictionary", "false").parquet(self.arrays_path)

    def commit_versions(self, versions: list[dict]) -> list[Row]:
        """Make copies visible by appending their ``model_versions`` rows
        (``complete`` true); their parameters must already be written."""
        names = [f.strip().split()[0] for f in VERSIONS_SCHEMA.split(",")]
        now = dt.datetime.now(dt.timezone.utc)
        common = {"saved_at": now, "complete": True, "settings_id": self._saved_settings() if versions else None}
        rows = [tuple({**v, **common}[n] for n in names) for v in versions]
        if rows:
            self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.versions_path)
        return [Row(**dict(zip(names, r))) for r in rows]

    def settings(self) -> DataFrame:
        return self._read(self.settings_path, SETTINGS_SCHEMA)

    def _saved_settings(self) -> str | None:
        """The id of this store's feature settings, written if they are new."""
        if self.features is None:
            return None
        values = dataclasses.asdict(self.features)
        settings_id = hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()
        if self.settings().filter(F.col("settings_id") == settings_id).isEmpty():
            row = (settings_id, list(self.features.first_stop_words), list(self.features.second_stop_words),
                   self.features.num_features, self.features.normalize)
            self.spark.createDataFrame([row], SETTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(self.settings_path)
        return settings_id

    def features_of(self, version: Row) -> Featurizer | None:
        """The feature settings a copy was trained on; None if none were stored."""
        if version.settings_id is None:
            return None
        row = self.settings().filter(F.col("settings_id") == version.settings_id).first()
        return Featurizer(tuple(row.first_stop_words), tuple(row.second_stop_words), row.num_features, row.normalize)

    def save(self, *, model_name: str, kind: str, version: int, classes: list[str] | None,
             num_features: int, alpha: float | None, intercept: float | None, rows_seen: int,
             last_batch_id: int, terms: DataFrame | None = None, class_rows: DataFrame | None = None,
             arrays: DataFrame | None = None) -> Row:
        """Append one complete copy and return its ``model_versions`` row.

        ``terms`` has ``label, feature, value``; ``class_rows`` has ``label,
        n_rows``; ``arrays`` has ``name, row, values``. They are written
        before the version row that makes the copy visible.
        """
        version_id = new_version_id()
        vid = F.lit(version_id).cast("bigint").alias("version_id")
        self.write_parameters(
            terms=terms.select(vid, "*") if terms is not None else None,
            class_rows=class_rows.select(vid, "*") if class_rows is not None else None,
            arrays=arrays.select(vid, "*") if arrays is not None else None)
        return self.commit_versions([dict(
            version_id=version_id, model_name=model_name, kind=kind, version=int(version),
            classes=list(classes) if classes is not None else None, num_features=int(num_features), alpha=alpha,
            intercept=intercept, rows_seen=int(rows_seen), last_batch_id=int(last_batch_id))])[0]


def new_version_id() -> int:
    """A fresh 63-bit id for a saved copy."""
    return uuid.uuid4().int >> 65


def new_version_ids(n: int) -> list[int]:
    """Fresh ids for ``n`` copies that are saved together. They follow one another, so
    that file statistics lead a reader of one copy past all other files."""
    first = min(new_version_id(), (1 << 63) - n)
    return list(range(first, first + n))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write per-batch metrics ``model, batch_id, metric, value``; a batch
    written again replaces its own rows (dynamic partition overwrite)."""
    (
        metrics.select("model", F.col("batch_id").cast("bigint"), "metric", F.col("value").cast("double"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model", "batch_id")
        .parquet(path)
    )


METRICS_SCHEMA = "metric string, value double, model string, batch_id bigint"


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, METRICS_SCHEMA).select("model", "batch_id", "metric", "value")
