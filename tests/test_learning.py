"""Tests for held-out accuracy and the absence of label leakage."""

import pytest
from pyspark.sql import functions as F

from shelfcast.learning.stockout_risk import (
    backtest_stockout_risk,
    forecast_stockout_risk,
)
from shelfcast.learning.suggestions import (
    suggest_categories,
    suggest_option_aliases,
    suggest_option_roles,
)
from shelfcast.operators.snapshots import unpack_state
from shelfcast.queries import insights
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import days_ago, make_dataframe, make_saved_state, variant


def product(
    product_id: int, title: str | None, category: str | None, **overrides
) -> dict:
    return variant(
        product_id,
        product={
            "id": str(product_id),
            "title": title,
            "category": {"full_name": category},
        },
        **overrides,
    )


def make_product_with_options(product_id: int, seq: int, **options: str | None) -> dict:
    selected_options = [
        {"name": name, "value": value} for name, value in options.items()
    ]
    return product(product_id, None, None, selected_options=selected_options) | {
        "fetch_seq": seq
    }


def get_category_suggestions(spark, *variants: dict):
    return suggest_categories(make_dataframe(spark, "product_variants", list(variants)))


def compute_accuracy(suggestions_df) -> float:
    rows = collect_dicts(suggestions_df)
    assert all(row["predicted"] and 0 <= row["confidence"] <= 1 for row in rows)
    labelled = [row for row in rows if row["label"]]
    return sum(row["label"] == row["predicted"] for row in labelled) / len(labelled)


def make_state_histories(spark, **patterns: str):
    availability_by_code = {"i": "in_stock", "o": "out_of_stock", "u": "unknown"}
    states = [
        make_saved_state(
            f"{name}{copy_index}",
            days_ago(len(pattern) - day),
            availability=availability_by_code[code],
        )
        for name, pattern in patterns.items()
        for copy_index in range(20)
        for day, code in enumerate(pattern)
        if code != "-"
    ]
    return unpack_state(make_dataframe(spark, "saved_states", states))


def test_held_out_accuracy_of_categories(spark, sample_dir):
    assert compute_accuracy(insights.category_suggestions(spark, sample_dir)) >= 0.75


def test_held_out_accuracy_of_option_roles(spark, sample_dir):
    assert compute_accuracy(insights.option_role_suggestions(spark, sample_dir)) >= 0.95


def test_product_label_does_not_leak_into_own_prediction(spark):
    other_products = [
        product(1, "Oak stool", "Seats"),
        product(2, "Ash stool", " Seats"),
        product(3, "Oak lamp", "Lights"),
    ]
    other_products.append(product(4, None, None))

    def get_predictions(target_label: str | None) -> dict:
        rows = collect_dicts(
            get_category_suggestions(
                spark, *other_products, product(5, "Elm stool", target_label)
            )
        )
        return {row["group_id"]: (row["predicted"], row["confidence"]) for row in rows}

    unlabelled = get_predictions(None)
    mislabelled = get_predictions("Lights")
    assert unlabelled["5"] == mislabelled["5"]
    assert unlabelled["5"][0] == "Seats"
    assert unlabelled["4"] == ("Seats", 0.0)


def test_prediction_is_null_without_other_labelled_products(spark):
    suggestions_df = get_category_suggestions(
        spark, product(1, "Oak stool", "Seats"), product(2, "Oak stool", " ")
    )
    assert collect_sorted_tuples(suggestions_df, "group_id", "label", "predicted") == [
        ("1", "Seats", None),
        ("2", None, "Seats"),
    ]


def test_option_roles_are_predicted_from_values_not_names(spark):
    variants = [
        make_product_with_options(
            1, 1, Color="Moss", Size="40 cm", Title="Default Title"
        ),
        make_product_with_options(1, 2, COLOR=" moss", Size="42 cm"),
        make_product_with_options(2, 3, Colour="Moss", Material="Oak", Pack=None),
        make_product_with_options(3, 4, Farbe="Moss", Länge="38 cm"),
        make_product_with_options(4, 5, Size="Oak"),
    ]
    roles_df = suggest_option_roles(make_dataframe(spark, "product_variants", variants))
    assert collect_sorted_tuples(
        roles_df.where("group_id = '1'"), "option_name", "value_count"
    ) == [("color", 1), ("size", 2)]
    assert collect_sorted_tuples(
        roles_df.where("group_id > '2'"), "option_name", "label", "predicted"
    ) == [
        ("farbe", None, "color"),
        ("länge", None, "size"),
        ("size", "size", "material"),
    ]


def test_alias_support_requires_predictive_option_values(spark):
    variants = [
        make_product_with_options(product_id, product_id, Color="Moss", Size="XL")
        for product_id in range(30)
    ]
    variants += [
        make_product_with_options(product_id, product_id, Farbe=" moss", Bundle="Pair")
        for product_id in range(30, 33)
    ]
    aliases = collect_dicts(
        suggest_option_aliases(
            suggest_option_roles(make_dataframe(spark, "product_variants", variants))
        ).orderBy("support")
    )
    assert [
        (row["option_name"], row["products"], round(row["support"])) for row in aliases
    ] == [
        ("bundle", 3, 0),
        ("farbe", 3, 1),
    ]
    assert aliases[1]["role"] == "color"


def test_stockout_risk_meets_auc_threshold(spark, sample_dir):
    predictions = insights.stockout_risk(spark, sample_dir).toPandas()
    positive_count = predictions.sold_out.sum()
    negative_count = (~predictions.sold_out).sum()
    u_statistic = (
        predictions.risk.rank()[predictions.sold_out].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert predictions.risk.between(0, 1).all()
    assert u_statistic / (positive_count * negative_count) >= 0.78


def test_held_out_snapshot_does_not_leak_into_risk_scores(spark):
    items_df = make_state_histories(
        spark, calm="iiiii", jumpy="oioio", gone="iiii-", unsure="iiiui"
    )
    modified_df = items_df.withColumn(
        "availability",
        F.when(F.col("saved_at") < days_ago(1), F.col("availability")).otherwise(
            "out_of_stock"
        ),
    )
    risks = collect_sorted_tuples(backtest_stockout_risk(items_df), "item_id", "risk")
    assert risks == collect_sorted_tuples(
        backtest_stockout_risk(modified_df), "item_id", "risk"
    )
    assert {item.rstrip("0123456789") for item, _ in risks} == {"calm", "jumpy"}


def test_forecast_covers_items_currently_in_stock(spark):
    risks = dict(
        collect_sorted_tuples(
            forecast_stockout_risk(
                make_state_histories(spark, calm="iiiii", jumpy="ioioi", out="iiiio")
            ),
            "item_id",
            "risk",
        )
    )
    assert len(risks) == 40
    assert risks["jumpy0"] > risks["calm0"]


def test_availability_change_forty_snapshots_ago_affects_risk(spark):
    items_df = make_state_histories(
        spark, calm="i" * 45, once="iiio" + "i" * 41, jumpy="ioi" * 15
    )
    risks = dict(
        collect_sorted_tuples(forecast_stockout_risk(items_df), "item_id", "risk")
    )
    assert risks["once0"] != pytest.approx(risks["calm0"], rel=0.1)


def test_token_shared_by_many_categories_contributes_to_prediction(spark):
    gifts = [
        product(product_id, "Gift", f"Kind {min(product_id, 20)}")
        for product_id in range(22)
    ]
    lamps = [product(product_id, "Lamp", "Lights") for product_id in range(30, 40)]
    [row] = collect_dicts(
        get_category_suggestions(
            spark, *gifts, *lamps, product(99, "Gift", None)
        ).where("group_id = '99'")
    )
    assert row["predicted"] == "Kind 20" and row["confidence"] > 0
