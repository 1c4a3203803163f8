"""Run batch inference on a raw export using the registry's active models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models.router import Router
from redress.operators.labels import TARGETS
from redress.operators.partitioning import repartition_if_small
from redress.plans.registry import Registry
from redress.plans.stages import publish_report
from redress.session import map_concurrently
from redress.sources import schemas
from redress.sources.parquet import read_parquet
from redress.sources.schemas import BOOLEAN, INT, LONG, STRING, build_schema
from redress.sources.stored import AppendOnlyTable

ROUTED_SCHEMA = build_schema(
    complaint_id=LONG,
    has_text=BOOLEAN,
    **{f"predicted_{target}": STRING for target in TARGETS},
    **{f"{target}_candidate": INT for target in TARGETS},
    **{f"{target}_model_version": INT for target in TARGETS},
)


def route_export(
    spark: SparkSession, registry_dir: str, input_path: str, output_dir: str
) -> DataFrame:
    """Write each complaint's predicted labels and the model versions used to ``routed``.

    A target without a registered model gets null labels and is listed in the ``routing`` report.
    """
    entries = map_concurrently(spark, Registry(spark, registry_dir).current, TARGETS)
    active_models = {
        entry.target: entry for entry in entries if entry and entry.model_path
    }
    router = Router.load(
        spark, {target: entry.model_path for target, entry in active_models.items()}
    )
    lineage_columns = {
        f"{target}_{name}": F.lit(entry[name])
        for target, entry in active_models.items()
        for name in ("candidate", "model_version")
    }

    text = F.col("complaint")
    complaints = repartition_if_small(
        read_parquet(spark, input_path, schemas.COMPLAINTS).select("complaint_id", text)
    )
    routed = router.route(complaints, text).withColumns(
        {"has_text": text.isNotNull(), **lineage_columns}
    )
    table = AppendOnlyTable(spark, f"{output_dir}/routed", ROUTED_SCHEMA)
    report = {
        "n_rows": table.replace(routed.to(ROUTED_SCHEMA)),
        "model_versions": {
            target: entry.model_version for target, entry in active_models.items()
        },
        "without_model": [target for target in TARGETS if target not in active_models],
    }
    publish_report(spark, output_dir, "routing", report)
    return table.read()
