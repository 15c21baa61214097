"""Publishing the eleven report layers as JSON datasets.

Each layer is written by its own distributed write; the fact table is split
by year into folders, and its records keep their year. Record counts come from ``observe`` on the written DataFrame, so no
second pass over the data is needed to fill the manifest.

A publication goes to a new version folder ``<out_dir>/v=<time>-<id>`` and is
sealed by a manifest written last. Readers take the newest sealed version, so
a new publication replaces the previous one whole, at once, and nothing
already written is ever deleted.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tradelens.operators import enrich, metrics, rankings
from tradelens.session import child_names, new_version_path, path_exists

# Published summary layers and what computes each from the lines, in document order. Each reads only its own columns.
SUMMARIES = (
    ("meta", metrics.kpi_summary),
    ("monthly", metrics.monthly_trend),
    ("annual", metrics.annual_summary),
    ("annual_pivot", metrics.yoy_growth),
    ("country_total", rankings.top_countries),
    ("country_cat", rankings.top_country_categories),
    ("importer", rankings.top_importers),
    ("product", rankings.top_products),
    ("aduana", rankings.top_customs_offices),
    ("estado", rankings.top_states),
)
FACTS = "facts"

# Field names of the dashboard document, per layer and in order. Layers not listed already carry them.
FIELDS = {
    "monthly": {"year": "AÑO_FULL", "month": "MES", "category": "CATEGORIA", "value": "fob_usd", "ops": "ops",
                "weight": "peso_kg", "period": "fecha"},
    "annual": {"year": "AÑO_FULL", "category": "CATEGORIA", "value": "fob_usd", "ops": "ops",
               "countries": "n_paises", "importers": "n_importadores"},
    "annual_pivot": {"year": "AÑO_FULL", "value": "FOB USD", "growth": "yoy_pct"},
    "country_total": {"country": "PAÍS DE ORIGEN", "value": "fob_usd", "ops": "ops"},
    "country_cat": {"country": "PAÍS DE ORIGEN", "category": "CATEGORIA", "value": "fob_usd", "ops": "ops"},
    "importer": {"importer": "IMPORTADOR", "state": "ESTADO DEL IMPORTADOR", "city": "CIUDAD DEL IMPORTADOR",
                 "value": "fob_usd", "ops": "ops", "countries": "n_paises"},
    "product": {"product": "PRODUCTO_CLEAN", "category": "CATEGORIA", "value": "fob_usd", "ops": "ops"},
    "aduana": {"office": "ADUANA, ESTADO, PUERTO", "value": "fob_usd", "ops": "ops"},
    "estado": {"state": "ESTADO DEL IMPORTADOR", "value": "fob_usd", "ops": "ops"},
}


def document_fields(name: str, frame: DataFrame, *beside: str) -> DataFrame:
    """A layer's records under the field names that the dashboard reads, with the columns ``beside`` them."""
    names = FIELDS.get(name) or {c: c for c in frame.columns if c not in beside}
    return frame.select(*[F.col(c).alias(shown) for c, shown in names.items()], *beside)


def json_safe(df: DataFrame) -> DataFrame:
    """NaN and infinities become null, so the JSON holds no non-standard number tokens."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_json(df: DataFrame, path: str, split_by: str | None = None, folders: str = "year", order: tuple[str, ...] = ()) -> int:
    """Write ``df`` as JSON lines with explicit nulls to a new folder; return records written.

    ``split_by`` names the column whose values, such as years, get folders of
    their own. ``folders`` carry a copy of it, so every record still has all its
    fields; under the column's own name they carry the column itself. The columns
    ``order`` only sort the records of a folder and are not written.
    """
    obs = Observation()
    observed = json_safe(df).observe(obs, F.count(F.lit(1)).alias("records"))
    if split_by:
        observed = observed.withColumn(folders, F.col(split_by))
    if order:
        observed = observed.repartition(folders).sortWithinPartitions(folders, *order).drop(*order)
    writer = observed.write.partitionBy(folders) if split_by else observed.write
    writer = (writer.mode("errorifexists").option("ignoreNullFields", "false")
              .option("encoding", "UTF-8"))
    writer.json(path)
    return int(obs.get["records"])


def layer_frames(lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """All layers by name.

    The lines are read once per layer. A shared pass would have to keep every
    combination of importer, product, country and office, of which there are about as many as lines.
    """
    return [(name, summary(lines)) for name, summary in SUMMARIES] + [(FACTS, enrich.fact_table(lines))]


MANIFEST = "_manifest"
#: What the records of a summary layer are sorted by.
ORDER = ("rank", "year", "month", "category")
WRITERS = 4


def publish_layers(lines: DataFrame, out_dir: str, beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write every layer under a new version of ``out_dir``; return the manifest (layer, records).

    ``beside`` holds further datasets of the version, such as refused files.
    They are written before the manifest that makes the version current.
    """
    return write_publication(layer_frames(lines), out_dir, beside)


def write_publication(layers: list[tuple[str, DataFrame]], out_dir: str, beside: dict[str, DataFrame] | None = None, state: str | None = None) -> DataFrame:
    """Write layers and the datasets ``beside`` them as a new version of ``out_dir``; return the manifest of the layers.

    Layers that hold several states of the report name the column that tells
    them apart as ``state``; every state then has a folder in each layer.
    Small layers leave most of a cluster idle, so several are written at a time.
    """
    spark = layers[0][1].sparkSession
    version = new_version_path(out_dir)

    def write(named: tuple[str, DataFrame]) -> tuple[str, int]:
        name, frame = named
        if state:
            order = tuple(c for c in ORDER if c in frame.columns)
            return name, write_json(document_fields(name, frame, state, *order), f"{version}/{name}", state, state, order)
        return name, write_json(document_fields(name, frame), f"{version}/{name}", split_by="anio" if name == FACTS else None)

    with ThreadPoolExecutor(WRITERS) as pool:
        manifest = list(pool.map(write, [*layers, *(beside or {}).items()]))[:len(layers)]
    result = spark.createDataFrame(manifest, "layer string, records bigint")
    result.coalesce(1).write.mode("errorifexists").json(f"{version}/{MANIFEST}")
    return result


def latest_publication(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest sealed publication under ``out_dir``, or None."""
    for name in reversed(child_names(spark, out_dir)):
        if name.startswith("v=") and path_exists(spark, f"{out_dir.rstrip('/')}/{name}/{MANIFEST}/_SUCCESS"):
            return f"{out_dir.rstrip('/')}/{name}"
    return None


def _count_sql(layer: str, sql: str) -> str:
    return f"SELECT '{layer}' AS layer, CAST(COUNT(*) AS BIGINT) AS records FROM ({sql}) q"


PUBLISH_LAYERS_SQL = "\nUNION ALL\n".join([
    _count_sql("meta", metrics.KPI_SUMMARY_SQL),
    _count_sql("monthly", metrics.MONTHLY_TREND_SQL),
    _count_sql("annual", metrics.ANNUAL_SUMMARY_SQL),
    _count_sql("annual_pivot", metrics.YOY_GROWTH_SQL),
    _count_sql("country_total", rankings.TOP_COUNTRIES_SQL),
    _count_sql("country_cat", rankings.TOP_COUNTRY_CATEGORIES_SQL),
    _count_sql("importer", rankings.TOP_IMPORTERS_SQL),
    _count_sql("product", rankings.TOP_PRODUCTS_SQL),
    _count_sql("aduana", rankings.TOP_CUSTOMS_OFFICES_SQL),
    _count_sql("estado", rankings.TOP_STATES_SQL),
    "SELECT 'facts' AS layer, CAST(COUNT(*) AS BIGINT) AS records FROM customs_lines",
])
