"""Domain constants and configurable feature engineering rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The event_action values that count as a conversion.
TARGET_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# The target action that completes a request; all the others start one.
COMPLETION_ACTION = "sub_submit_success"

# The campaign, device and geo columns of a session, in schema order.
CATEGORICALS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_adcontent",
    "utm_keyword",
    "device_category",
    "device_os",
    "device_brand",
    "device_model",
    "device_screen_resolution",
    "device_browser",
    "geo_country",
    "geo_city",
)

# Placeholder for null categorical values.
MISSING = "(none)"

# The feature families extracted from a hit's URL, in model input order.
RATE_FAMILIES = ("source", "item", "brand")

DEFAULT_MODEL = "last"


@dataclass(frozen=True)
class FeatureRules:
    """Rules for labeling conversions and selecting traffic source features.

    Attributes:
        target_actions: The ``event_action`` values that count as a conversion.
        source_aliases: ``(alias, canonical name)`` pairs. An alias's rate is added to the rate of
            its canonical source.
        min_source_total: A source is kept if its rates, summed over all sessions, exceed this.
        denied_sources: Sources that are always excluded from the features.
    """

    target_actions: tuple[str, ...] = TARGET_ACTIONS
    source_aliases: tuple[tuple[str, str], ...] = (
        ("google_poisk", "google"),
        ("google_poisk_web", "google"),
    )
    min_source_total: float = 1.0
    denied_sources: tuple[str, ...] = (
        "yandex_poisk",
        "yandex_poisk_web",
        "dzen",
        "vk",
        "fb",
    )

    @classmethod
    def from_document(cls, document: Mapping) -> FeatureRules:
        """Build rules from a parsed JSON object, using defaults for missing attributes."""

        def lists_to_tuples(value):
            return (
                tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value
            )

        return cls(**{name: lists_to_tuples(value) for name, value in document.items()})


DEFAULT_RULES = FeatureRules()
