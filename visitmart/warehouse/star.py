"""Registry of all warehouse models, exposed by name as lazy DataFrames."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame

from visitmart.entities import ENTITIES
from visitmart.functions.money import (
    convert_columns_to_cents,
    convert_columns_to_currency,
)
from visitmart.operators.frames import Tables
from visitmart.operators.skew import HotKeySampler
from visitmart.warehouse import dimensions, facts, marts
from visitmart.warehouse.staging import stage

_STAGING_ENTITIES = {f"stg_{entity.name}": entity for entity in ENTITIES}
_FACT_BUILDERS = {
    "fct_encounters": facts.fct_encounters,
    "fct_referrals": facts.fct_referrals,
}
_MODEL_BUILDERS: dict[str, Callable[[Star], DataFrame]] = {
    "int_claims_by_encounter": facts.int_claims_by_encounter,
    "dim_patient": dimensions.dim_patient,
    "dim_provider": dimensions.dim_provider,
    "dim_clinic_location": dimensions.dim_clinic_location,
    "dim_payer": dimensions.dim_payer,
    "dim_date": dimensions.dim_date,
    "visits": facts.visits,
    **_FACT_BUILDERS,
    "mart_clinic_utilization_monthly": marts.mart_clinic_utilization_monthly,
    "mart_payer_financials_monthly": marts.mart_payer_financials_monthly,
    "mart_referral_funnel_monthly": marts.mart_referral_funnel_monthly,
}

VIEWS = (*_STAGING_ENTITIES, "int_claims_by_encounter")
DIMENSIONS = tuple(name for name in _MODEL_BUILDERS if name.startswith("dim_"))
FACTS = tuple(name for name in _MODEL_BUILDERS if name.startswith("fct_"))
MARTS = tuple(name for name in _MODEL_BUILDERS if name.startswith("mart_"))
TABLES = (*DIMENSIONS, *FACTS, *MARTS)

# Stored fact tables are partitioned by month. The partition column is not part of the public schema.
FACT_PARTITION = "month_start"

# Foreign keys for each fact table, as column -> (dimension table, dimension key).
RELATIONSHIPS = {
    "fct_encounters": {
        "patient_key": ("dim_patient", "patient_key"),
        "provider_key": ("dim_provider", "provider_key"),
        "clinic_key": ("dim_clinic_location", "clinic_key"),
        "payer_key": ("dim_payer", "payer_key"),
        "encounter_date_key": ("dim_date", "date_key"),
    },
    "fct_referrals": {
        "patient_key": ("dim_patient", "patient_key"),
        "clinic_key": ("dim_clinic_location", "clinic_key"),
        "referral_date_key": ("dim_date", "date_key"),
    },
}


class Star(Mapping[str, DataFrame]):
    """Mapping of model names to DataFrames built from a set of landed tables.

    ``star[name]`` returns a model for downstream transformations, with amounts in cents, and
    ``star.table(name)`` returns it with its public schema. Precomputed models in ``given``, such as
    stored tables, are reused instead of being rebuilt.
    """

    def __init__(self, landed: Tables, given: Tables | None = None):
        self.landed = landed
        self._given = given or {}
        self._models: dict[str, DataFrame] = {}
        self._samples: dict[str, HotKeySampler] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models.setdefault(name, self._model(name))
        return self._models[name]

    def __iter__(self) -> Iterator[str]:
        return iter((*_STAGING_ENTITIES, *_MODEL_BUILDERS))

    def __len__(self) -> int:
        return len(_STAGING_ENTITIES) + len(_MODEL_BUILDERS)

    def is_given(self, name: str) -> bool:
        return name in self._given

    def table(self, name: str) -> DataFrame:
        """Return a model with its public schema, with amounts as decimals."""
        return convert_columns_to_currency(
            self[name].drop(FACT_PARTITION) if name in FACTS else self[name]
        )

    def fact_to_store(
        self, name: str, layout: facts.Layout = lambda df: df
    ) -> DataFrame:
        """Rebuild a fact table with its public schema and apply the write layout."""
        return convert_columns_to_currency(_FACT_BUILDERS[name](self, layout))

    def sample(self, name: str) -> HotKeySampler:
        """Return the hot key sampler for a staging view or precomputed table, shared by all joins on it."""
        key_columns = [
            column for column in self[name].columns if column.endswith(("_id", "_key"))
        ]
        return self._samples.setdefault(name, HotKeySampler(self[name], key_columns))

    def with_given(self, tables: Tables) -> Star:
        """Return a copy with additional precomputed models, reusing the staging views and their samplers."""
        star = Star(self.landed, {**self._given, **tables})
        star._models = {
            name: model
            for name, model in self._models.items()
            if name in _STAGING_ENTITIES
        }
        star._samples = {
            name: sampler
            for name, sampler in self._samples.items()
            if name in _STAGING_ENTITIES
        }
        return star

    def with_landed(self, **tables: DataFrame) -> Star:
        """Return a copy with the specified landed tables replaced.

        Precomputed dimensions are reused, while facts and marts are rebuilt.
        """
        precomputed_dimensions = {
            name: self._given[name] for name in DIMENSIONS if self.is_given(name)
        }
        return Star(ChainMap(tables, self.landed), precomputed_dimensions)

    def _model(self, name: str) -> DataFrame:
        if self.is_given(name):
            return convert_columns_to_cents(self._given[name])
        if name == "visits" and self.is_given("fct_encounters"):
            return self["fct_encounters"]
        if entity := _STAGING_ENTITIES.get(name):
            return stage(entity, self.landed[entity.name])
        return _MODEL_BUILDERS[name](self)
