"""Amendment history (SCD Type 2) of physical contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from riskframes.operators.cleaning import CONTRACT_TERMS, get_valid_contracts
from riskframes.operators.rows import get_top_n_per_key


def get_contract_observations(feed: DataFrame) -> DataFrame:
    """Deduplicate valid contract records to one row per `contract_id` and `ingestion_ts`."""
    return get_top_n_per_key(
        get_valid_contracts(feed), ["contract_id", "ingestion_ts"], CONTRACT_TERMS
    )


def build_contract_versions(observations: DataFrame) -> DataFrame:
    """Build one row per version of a contract's terms, with its validity period.

    `observations` must include all `get_contract_observations` rows for each contract it covers.
    Resending the current terms does not create a version; reverting to earlier terms does. A contract
    has at most one observation per load, which bounds the size of its window partition.
    """
    contract_window = Window.partitionBy("contract_id").orderBy("ingestion_ts")
    terms = struct(*CONTRACT_TERMS)
    notional = col("quantity_mt") * col("contract_price")
    changes = observations.withColumn(
        "resent", terms.eqNullSafe(lag(terms).over(contract_window))
    ).filter("not resent")
    return changes.select(
        "contract_id",
        row_number().over(contract_window).alias("version_no"),
        *CONTRACT_TERMS,
        col("ingestion_ts").alias("valid_from"),
        lead("ingestion_ts").over(contract_window).alias("valid_to"),
        (notional - lag(notional).over(contract_window)).alias("notional_change_usd"),
    )
