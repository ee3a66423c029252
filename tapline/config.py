"""Domain vocabulary shared by every job.

The wide tables have a fixed schema so that a model trained on one run can
score the next: scoring data may lack a component or bring a new brand, and
the columns must still line up. The lists below are that schema. The
``component_vocabulary`` and ``brand_vocabulary`` jobs learn the lists from
data, so a change in the plants' systems shows up there first.
"""

from __future__ import annotations

from statistics import NormalDist

# Vote columns of the panel exports, after column-name normalisation, in
# export order: aroma, appearance, flavor, body, freshness.
VOTE_COLUMNS = ["aroma_code", "appearance_code", "flavor_code", "body_code", "fresh_code"]

# Raw vote code meaning "fail"; every other code (pass, no answer, unsure,
# unexpected, missing) counts as a pass.
FAIL_CODE = 2

# Lab components that become feature columns, exact ComponentName values in
# ascending code-point order (case-sensitive, so "pH" sorts last).
COMPONENTS = [
    "ABV",
    "Acetaldehyde",
    "Acetic Acid",
    "Apparent Extract",
    "Bitterness BU",
    "CO2",
    "Calories",
    "Color SRM",
    "Copper",
    "DMS",
    "Diacetyl",
    "Dissolved O2",
    "Ethyl Acetate",
    "Foam Stability",
    "Free Amino Nitrogen",
    "Haze 25°",
    "Iron",
    "Isoamyl Acetate",
    "Original Gravity",
    "Real Degree Fermentation",
    "Real Extract",
    "Total Polyphenols",
    "Turbidity 90°",
    "pH",
]

# Normalised brand names (punctuation removed, lower-cased) that become 0/1
# indicator columns, in ascending code-point order.
BRANDS = [
    "cinder cone porter",
    "copper kettle amber",
    "fig  rye",
    "hop wire ipa",
    "kölsch blonde",
    "low tide lager",
    "meadowlark wheat",
    "night heron stout",
    "quarry pale ale",
    "ridge runner red",
    "saison dété",
    "wild plum sour",
]

# A panel passes a batch when the weighted share of passing votes reaches this.
PASS_THRESHOLD = 0.9

# Missing feature values become the 0.001 quantile of the standard normal
# distribution: far in the tail of any standardised column.
SENTINEL = NormalDist().inv_cdf(0.001)

# Seed and holdout fraction of the train/test split.
SPLIT_SEED = 1234
TEST_FRACTION = 0.1

# Comments from sessions before this instant (UTC) train the TF-IDF vocabulary.
TEXT_TRAINING_END = "2025-01-01T00:00:00Z"

# Site exports of the panel votes: site tag -> table name.
SITE_EXPORTS = {"ELM": "tasting_elm", "WDL": "tasting_wdl"}
