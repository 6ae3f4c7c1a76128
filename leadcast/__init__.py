"""Clickstream features, conversion models and reports on Apache Spark."""

from leadcast.config import FeatureRules
from leadcast.features.rates import hit_features
from leadcast.features.sessions import session_features, split_label
from leadcast.features.vocabulary import rate_vocabulary
from leadcast.features.wide import wide_features, widen
from leadcast.models.boosting import BoostingSettings
from leadcast.models.sampling import OneClassError
from leadcast.models.scoring import align_features, predict, score_features
from leadcast.models.store import UnknownModelError, load_model, load_scores, save_model
from leadcast.models.training import train
from leadcast.schemas import SchemaError
from leadcast.session import build_session

__version__ = "0.1.0"

__all__ = [
    "BoostingSettings",
    "FeatureRules",
    "OneClassError",
    "SchemaError",
    "UnknownModelError",
    "align_features",
    "build_session",
    "hit_features",
    "load_model",
    "load_scores",
    "predict",
    "rate_vocabulary",
    "save_model",
    "score_features",
    "session_features",
    "split_label",
    "train",
    "wide_features",
    "widen",
]
