"""Batch scoring for raw exports of unlabeled applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskflow import schemas
from riskflow.operators.cleaning import derive_features
from riskflow.operators.scoring import with_probability
from riskflow.sources.application_files import CsvLayout, read_csv
from riskflow.sources.registry import Registry
from riskflow.sources.sinks import replace_table


def score_export(
    source_path: str,
    registry: Registry,
    output_path: str,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Score each CSV record with the production model and overwrite the table at ``output_path``.

    Records with ``bad_features`` have a null ``probability``. Returns the written table.
    """
    version = registry.production_version()
    model = registry.load(version)
    applications_df = read_csv(
        registry.spark, source_path, schemas.APPLICATIONS_TEST, layout
    )
    scored_df = with_probability(
        derive_features(applications_df, model.feature_names), model
    )
    version_col = lit(version).alias("model_version")
    output_df = scored_df.select(
        "line_no", "id", version_col, "bad_features", "probability"
    )
    return replace_table(output_df, output_path)
