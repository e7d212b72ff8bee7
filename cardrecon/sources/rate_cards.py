"""Product rate cards: `{product: {"a_vista" or "parcelado": {"mdr_percentual": percent}}}`."""

import math
from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.money import STATED_RATE_TYPE

RateCard = Mapping[str, Mapping[str, Mapping[str, Any]]]

RATE_KEY = "mdr_percentual"

# Default rate card for pricing a proposal. Rates are percentages.
PROPOSED_CARD: RateCard = {
    "Visa Débito": {"a_vista": {RATE_KEY: 0.95}},
    "Master Débito": {"a_vista": {RATE_KEY: 0.95}},
    "Elo Débito": {"a_vista": {RATE_KEY: 1.30}},
    "Visa Crédito": {"a_vista": {RATE_KEY: 1.74}, "parcelado": {RATE_KEY: 2.05}},
    "Master Crédito": {"a_vista": {RATE_KEY: 1.74}, "parcelado": {RATE_KEY: 2.05}},
    "Elo Crédito": {"a_vista": {RATE_KEY: 2.04}, "parcelado": {RATE_KEY: 2.71}},
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
# Matches the start of a JSON number. Spark renders numbers that overflow a double as "Infinity".
_JSON_NUMBER_PATTERN = '^"?-?([0-9]|Infinity)'
_RATE_UPPER_BOUND = 10**12


def flatten_card(card: RateCard) -> dict[tuple[str, str], Decimal]:
    """Return rates keyed by (product, instalment type). Raise `ValueError` for a malformed card."""

    def require_mapping(value: Any, label: str) -> Mapping:
        if not isinstance(value, Mapping):
            raise ValueError(f"{label} is not an object")
        return value

    rates = {}
    for product, instalment_types in require_mapping(card, "the rate card").items():
        for type_name, entry in require_mapping(instalment_types, product).items():
            rate = require_mapping(entry, f"{product} / {type_name}").get(RATE_KEY)
            if type(rate) not in (int, float, Decimal) or not math.isfinite(rate):
                raise ValueError(f"{product} / {type_name} has no numeric {RATE_KEY}")
            if abs(rate) >= _RATE_UPPER_BOUND:
                raise ValueError(
                    f"{product} / {type_name} has a rate too large to price"
                )
            rates[product, type_name] = Decimal(str(rate))
    return rates


def card_rate(card: RateCard) -> Column:
    """Look up each row's rate by `codigo_produto` and `tipo_parcelamento`; null if not found."""
    rate = F.when(F.lit(False), None)
    for (product, type_name), percent in flatten_card(card).items():
        is_match = (F.col("codigo_produto") == product) & (
            F.col("tipo_parcelamento") == type_name
        )
        rate = rate.when(is_match, F.lit(f"{percent:f}").cast(STATED_RATE_TYPE))
    return rate.cast(STATED_RATE_TYPE)


def parse_cards(cards_df: DataFrame) -> DataFrame:
    """Parse JSON rate cards into rows of `card_id`, product, instalment type, `rate` and `problem`.

    Every card yields at least one row. Invalid cards are reported in `problem` and do not fail the
    job. Any JSON number is a valid rate, but one with more than 30 digits is returned as null.
    """
    product = F.col("codigo_produto")
    type_name = F.col("tipo_parcelamento")
    documents_df = cards_df.select(
        "card_id", _tag_json_strings("taxas_json").alias("value")
    )
    products_df = _explode_members(
        documents_df.withColumn("is_card", _is_object()), "codigo_produto"
    )
    entries_df = _explode_members(
        products_df.withColumn("has_types", _is_object()), "tipo_parcelamento"
    )

    rate_pairs = F.filter(
        _key_value_pairs(), lambda pair: pair["key"] == _STRING_TAG + RATE_KEY
    )
    rate_text = F.try_element_at(rate_pairs, F.lit(-1))["value"]
    is_number = F.coalesce(rate_text.rlike(_JSON_NUMBER_PATTERN), F.lit(False))
    rate = F.when(is_number, rate_text.try_cast(STATED_RATE_TYPE)).alias("rate")
    product_error = F.format_string("%s is not an object", product)
    rate_error = F.format_string(
        f"%s / %s has no numeric {RATE_KEY}", product, type_name
    )
    validation_error = (
        F.when(~F.col("is_card"), "the rate card is not a JSON object")
        .when(product.isNotNull() & ~F.col("has_types"), product_error)
        .when(type_name.isNotNull() & ~is_number, rate_error)
    )
    return entries_df.select(
        "card_id", product, type_name, rate, validation_error.alias("problem")
    )


def _tag_json_strings(json_col: str) -> Column:
    """Prefix every JSON string with a tag. Return null unless the input is a single JSON value.

    Spark returns member values as unquoted text, so the tag is needed to tell `1.5` from `"1.5"`.
    Spark also ignores content after the first value, so the document is parsed as the first element
    of a two-element array. The second is an untagged sentinel string that no input can produce.
    """
    tagged = F.regexp_replace(json_col, _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1"')
    pair = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',""]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when((F.size(pair) == 2) & (F.get(pair, 1) == ""), F.get(pair, 0))


def _is_object() -> Column:
    return F.coalesce(F.col("value").startswith("{"), F.lit(False))


def _key_value_pairs() -> Column:
    """Parse `value` into key-value pairs, keeping duplicate keys; null if it is not a JSON object."""
    object_json = F.when(_is_object(), F.col("value"))
    return F.map_entries(
        F.from_json(object_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def _explode_members(df: DataFrame, key_col: str) -> DataFrame:
    """Explode JSON objects into one row per key, in `key_col`. Duplicate keys keep the last value."""
    reversed_df = df.withColumn("pairs", F.reverse(_key_value_pairs()))
    reversed_df = reversed_df.withColumn("keys", F.col("pairs.key"))
    deduplicated = F.filter(
        "pairs", lambda pair, i: F.array_position("keys", pair["key"]) == i + 1
    )
    members_df = reversed_df.select(
        *df.drop("value").columns, F.inline_outer(deduplicated)
    )
    return members_df.withColumn(
        key_col, F.substr("key", F.lit(len(_STRING_TAG) + 1))
    ).drop("key")
