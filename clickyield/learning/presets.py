"""Predictor sets and hyperparameter presets for the scoring jobs."""

from __future__ import annotations

from dataclasses import replace

from clickyield.learning.matrix import Predictors
from clickyield.learning.params import BoostingParams
from clickyield.operators import recipes
from clickyield.schemas import CATEGORIES, CODES, PREPARED_PREDICTORS, TIME_PARTS

STANDARD = Predictors(recipes.STANDARD_PREDICTORS, CATEGORIES)
EXTENDED = Predictors(recipes.EXTENDED_PREDICTORS, (*CATEGORIES, "day"))
BASIC = Predictors(recipes.BASIC_PREDICTORS, (*CODES, "day"), rated=("ip",))
BASIC_WITHOUT_ADDRESS = Predictors((*CODES, *TIME_PARTS), CODES)
PREPARED = Predictors(PREPARED_PREDICTORS, CATEGORIES)

# The main model, evaluated on a holdout set from the end of the labelled log.
HOLDOUT_BOOSTING = BoostingParams(
    positive_weight=200, l1=0.5, l2=0.5, max_rounds=2000, patience=50
)

# Models evaluated on their own training data, using extended or basic predictors.
EXTENDED_BOOSTING = BoostingParams(learning_rate=0.15, positive_weight=99)
DEEP_MEMBER_BOOSTING = replace(EXTENDED_BOOSTING, max_depth=6, max_leaves=63)
DEEP_SINGLE_BOOSTING = replace(
    EXTENDED_BOOSTING, max_depth=6, max_leaves=80, max_rounds=1000
)
SMALL_MEMBER_BOOSTING = BoostingParams(learning_rate=0.15, max_rounds=1000)

# Models for the prepared tables. The feature-cross model runs every round and keeps the best.
PREPARED_BOOSTING = BoostingParams(positive_weight=200)
COMPONENT_BOOSTING = replace(PREPARED_BOOSTING, max_rounds=500)
CROSS_BOOSTING = BoostingParams(
    max_leaves=8,
    min_leaf_rows=1,
    positive_weight=200,
    predictor_share=1.0,
    l2=3.0,
    max_rounds=300,
    patience=300,
)

# Unlabelled clicks that score above this threshold are pseudo-labelled as positive.
CONFIDENCE_THRESHOLD = 0.99
