"""Reports on licence-to-works mappings and on works code coverage after the permit repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.permits.codes import NO_LICENCE, extract_project_code
from tallyhouse.scratch import materialize


def licence_code_pairs(permits: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distinct (licence, works code) pairs from the permits and all source lists."""
    permit_pairs = permits.selectExpr(
        "builders_license", "explode(array(sub_prj_code_auto, sub_prj_code_force))"
    )
    pairs = (
        sources.select("licence", "works_code").union(permit_pairs).dropna().distinct()
    )
    return pairs.withColumn("project_code", extract_project_code("works_code"))


def licence_clusters(pairs: DataFrame) -> DataFrame:
    """Cluster licences into connected components, where licences sharing a works code are linked."""
    valid_pairs = materialize(
        pairs.where(
            ~F.col("licence").isin("", NO_LICENCE) & (F.col("works_code") != "")
        ).drop("project_code")
    )
    # Linking each licence to the minimum licence for its code connects them all with one edge each.
    min_licences = valid_pairs.groupBy("works_code").agg(
        F.expr("min(licence) AS first_claimant")
    )
    edges = materialize(
        skew_join(valid_pairs, min_licences, ["works_code"]).drop("works_code")
    )
    components = connected_components(
        edges.where("licence != first_claimant").toDF("src", "dst")
    )
    licences = (
        edges.groupBy("licence")
        .agg(F.expr("count_if(licence = first_claimant) AS own_codes"))
        .join(components.withColumnRenamed("node", "licence"), "licence", "left")
        .selectExpr(
            "licence", "coalesce(component, licence) AS cluster_id", "own_codes"
        )
    )
    cluster_sizes = licences.groupBy("cluster_id").agg(
        F.expr("count(*) AS licence_count"),
        F.expr("sum(own_codes) AS code_count"),
        F.expr("count(*) > 1 OR sum(own_codes) > 1 AS needs_review"),
    )
    return skew_join(licences.drop("own_codes"), cluster_sizes, ["cluster_id"])


def code_coverage(permits: DataFrame) -> DataFrame:
    """Report works code coverage per issue year, with counts by match method and conflicts between methods."""
    is_uncoded = "sub_prj_code_auto IS NULL AND sub_prj_code_force IS NULL"
    return permits.groupBy(F.year("date_of_issue").alias("issue_year")).agg(
        F.expr("count(*) AS permit_count"),
        F.expr("count(sub_prj_code_auto) AS by_licence"),
        F.expr(
            "count_if(sub_prj_code_auto IS NULL AND sub_prj_code_force IS NOT NULL) AS by_name_only"
        ),
        F.expr(f"count_if({is_uncoded}) AS uncoded"),
        F.expr("count_if(sub_prj_code_auto != sub_prj_code_force) AS disagreeing"),
        F.expr(
            f"coalesce(sum(contract_price) FILTER (WHERE {is_uncoded}), 0) AS uncoded_price"
        ),
    )
