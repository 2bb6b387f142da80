"""Schema definitions for the eight entities from the clinical, CRM and finance sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto


class FieldKind(Enum):
    """The logical type of a field, which determines its landing type and how it is cast."""

    TEXT = auto()
    DAY = auto()
    TIME = auto()
    MONEY = auto()
    INTEGER = auto()
    FLAG = auto()

    @property
    def landed_type(self) -> str:
        """The Spark type of the raw JSON value. Dates and timestamps are loaded as strings."""
        return {
            FieldKind.MONEY: "double",
            FieldKind.INTEGER: "bigint",
            FieldKind.FLAG: "boolean",
        }.get(self, "string")


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type from a source system. The first field is its ID column."""

    source: str
    name: str
    fields: Mapping[str, FieldKind]

    @property
    def id(self) -> str:
        return next(iter(self.fields))

    @property
    def landing_table(self) -> str:
        return f"{self.source}_{self.name}"

    @property
    def landed_schema(self) -> str:
        return ", ".join(
            f"{field} {kind.landed_type}" for field, kind in self.fields.items()
        )

    @property
    def text_schema(self) -> str:
        """An all-string schema that accepts any well-formed record."""
        return ", ".join(f"{field} string" for field in self.fields)

    def fields_of(self, *kinds: FieldKind) -> list[str]:
        return [field for field, kind in self.fields.items() if kind in kinds]


PATIENTS = Entity(
    "clinical",
    "patients",
    {
        "patient_id": FieldKind.TEXT,
        "birth_date": FieldKind.DAY,
        "sex": FieldKind.TEXT,
        "created_at": FieldKind.TIME,
    },
)
PROVIDERS = Entity(
    "clinical",
    "providers",
    {
        "provider_id": FieldKind.TEXT,
        "clinic_id": FieldKind.TEXT,
        "specialty": FieldKind.TEXT,
        "employment_type": FieldKind.TEXT,
        "weekly_capacity_hours": FieldKind.INTEGER,
        "active_flag": FieldKind.FLAG,
    },
)
CLINICS = Entity(
    "clinical",
    "clinics",
    dict.fromkeys(
        ("clinic_id", "clinic_name", "city", "state", "timezone"), FieldKind.TEXT
    ),
)
ENCOUNTERS = Entity(
    "clinical",
    "encounters",
    {
        "encounter_id": FieldKind.TEXT,
        "patient_id": FieldKind.TEXT,
        "provider_id": FieldKind.TEXT,
        "clinic_id": FieldKind.TEXT,
        "payer_id": FieldKind.TEXT,
        "start_ts": FieldKind.TIME,
        "end_ts": FieldKind.TIME,
        "scheduled_duration_minutes": FieldKind.INTEGER,
        "session_type": FieldKind.TEXT,
        "status": FieldKind.TEXT,
        "base_encounter_cost": FieldKind.MONEY,
    },
)
PROFILE_HISTORY = Entity(
    "crm",
    "patient_profile_history",
    {
        "patient_id": FieldKind.TEXT,
        "city": FieldKind.TEXT,
        "state": FieldKind.TEXT,
        "preferred_language": FieldKind.TEXT,
        "payer_id": FieldKind.TEXT,
        "effective_from": FieldKind.DAY,
        "effective_to": FieldKind.DAY,
        "is_current": FieldKind.FLAG,
    },
)
REFERRALS = Entity(
    "crm",
    "referrals",
    {
        "referral_id": FieldKind.TEXT,
        "patient_id": FieldKind.TEXT,
        "clinic_id": FieldKind.TEXT,
        "referral_date": FieldKind.DAY,
        "source_channel": FieldKind.TEXT,
        "referral_status": FieldKind.TEXT,
        "intake_scheduled_at": FieldKind.TIME,
        "converted_at": FieldKind.TIME,
    },
)
PAYERS = Entity(
    "finance",
    "payers",
    dict.fromkeys(("payer_id", "payer_name", "payer_type"), FieldKind.TEXT),
)
CLAIMS = Entity(
    "finance",
    "claims",
    {
        "claim_id": FieldKind.TEXT,
        "encounter_id": FieldKind.TEXT,
        "patient_id": FieldKind.TEXT,
        "payer_id": FieldKind.TEXT,
        "submitted_at": FieldKind.TIME,
        "paid_at": FieldKind.TIME,
        "billed_amount": FieldKind.MONEY,
        "allowed_amount": FieldKind.MONEY,
        "reimbursement_amount": FieldKind.MONEY,
        "claim_status": FieldKind.TEXT,
    },
)

ENTITIES = (
    PATIENTS,
    PROVIDERS,
    CLINICS,
    ENCOUNTERS,
    PROFILE_HISTORY,
    REFERRALS,
    PAYERS,
    CLAIMS,
)


def find_entity(source: str, name: str) -> Entity:
    """Look up an entity by source and name, raising ``ValueError`` if there is no match."""
    for entity in ENTITIES:
        if (entity.source, entity.name) == (source, name):
            return entity
    raise ValueError(f"unknown entity: {source}/{name}")
