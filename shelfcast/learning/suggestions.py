"""Suggest product categories, and roles for options with unrecognized names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import id_number
from shelfcast.functions.rules import first_match
from shelfcast.functions.text import fold, trim_to_null
from shelfcast.learning.token_votes import predict_labels, words
from shelfcast.operators.fields import PLACEHOLDER_OPTION
from shelfcast.operators.skew import first_per_key
from shelfcast.schemas import PRODUCT_KEY
from shelfcast.spec import OPTION_ROLES
from shelfcast.storage.tables import materialize_to_storage


def suggest_categories(variants: DataFrame) -> DataFrame:
    """Predict each product's category from its title, type and tags. ``label`` holds its existing category."""
    product_texts = _with_group_id(variants).select(
        *PRODUCT_KEY,
        "fetch_seq",
        trim_to_null("product.category.full_name").alias("label"),
        F.concat_ws(" ", "product.title", "product.product_type", "product.tags").alias(
            "text"
        ),
    )
    products = materialize_to_storage(
        first_per_key(product_texts, PRODUCT_KEY, "fetch_seq").drop("fetch_seq"),
        "products",
    )
    examples = products.withColumn("subject", F.lit("category"))
    product_tokens = examples.select(
        *PRODUCT_KEY,
        F.explode(F.array_distinct(words("text"))).alias("token"),
        F.array("subject").alias("subjects"),
        F.expr("if(label IS NULL, array(), array(label)) AS own_labels"),
    )
    return predict_labels(
        examples.drop("text"), product_tokens, labels_per_product=1
    ).drop("subject")


def suggest_option_roles(variants: DataFrame) -> DataFrame:
    """Predict each option's role from its values alone. ``label`` holds the role derived from its name."""
    role = first_match(
        {role: F.col("subject").isin(*names) for role, names in OPTION_ROLES.items()}
    )
    option_values = (
        _with_group_id(variants)
        .select(*PRODUCT_KEY, F.inline("selected_options"))
        .select(
            *PRODUCT_KEY, fold("name").alias("subject"), fold("value").alias("value")
        )
        .filter(
            ~F.col("subject").isin("", PLACEHOLDER_OPTION.lower())
            & (F.col("value") != "")
        )
    )
    option_values = materialize_to_storage(
        option_values.distinct().withColumn("label", role), "option-values"
    )
    examples = option_values.groupBy(*PRODUCT_KEY, "subject", "label").agg(
        F.count("*").alias("value_count")
    )
    # Add the whole value as a token with its numbers masked, so an unseen "38 cm" matches a known "40 cm".
    tokens = F.array_append(
        words("value"), F.concat(F.lit("="), F.regexp_replace("value", "[0-9]+", "9"))
    )
    product_tokens = (
        option_values.withColumn("token", F.explode(tokens))
        .groupBy(*PRODUCT_KEY, "token")
        .agg(
            F.collect_set("subject").alias("subjects"),
            F.collect_set("label").alias("own_labels"),
        )
    )
    roles = predict_labels(
        examples,
        materialize_to_storage(product_tokens, "token-uses"),
        labels_per_product=len(OPTION_ROLES),
    )
    return roles.selectExpr(
        *PRODUCT_KEY,
        "subject AS option_name",
        "value_count",
        "label",
        "predicted",
        "confidence",
    )


def suggest_option_aliases(roles: DataFrame) -> DataFrame:
    """Return the predicted ``role`` with the highest total confidence for each unlabelled option name.

    ``support`` is that role's confidence averaged over all ``products`` using the name. A name such as
    "Farbe" scores close to 1 and is worth adding as an alias; one such as "Bundle" scores close to 0.
    """
    unlabelled_groups = roles.filter("label IS NULL AND predicted IS NOT NULL").groupBy(
        "option_name", "predicted"
    )
    role_scores = unlabelled_groups.agg(
        F.count("*").alias("products"),
        F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("weight"),
    )
    return role_scores.groupBy("option_name").agg(
        F.expr("max(struct(weight, predicted)).predicted AS role"),
        F.expr("sum(products) AS products"),
        F.expr("double(max(weight)) / sum(products) AS support"),
    )


def _with_group_id(variants: DataFrame) -> DataFrame:
    return variants.withColumn("group_id", id_number("product.id")).filter(
        "group_id IS NOT NULL"
    )
