"""Small, seeded tables in which every kind of fault is common. All of it is made up for the tests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    Records,
    make_manifest_entry,
    page,
    make_pull_responses,
    make_api_response,
)
from visitmart.entities import CLAIMS, ENCOUNTERS, ENTITIES, Entity, FieldKind

_TABLE_SIZES = {
    "patients": 40,
    "providers": 25,
    "clinics": 5,
    "payers": 5,
    "encounters": 500,
    "patient_profile_history": 60,
    "referrals": 80,
    "claims": 500,
}
_VALUES_BY_FIELD = {
    "status": ["completed"] * 6
    + ["no_show", "no_show", "cancelled", "COMPLETED", "completed "],
    "claim_status": [
        "paid",
        "paid",
        "pending",
        "denied",
        "partial",
        "Paid",
        "not_submitted",
        "",
    ],
    "payer_type": ["commercial", "commercial", "medicaid_managed", "self_pay"],
}
_EDGE_CASE_STRINGS = [
    "north",
    "North",
    "north ",
    "",
    "é",
    "é",
    "東",
    "\U0001f3e5",
    "～",
    'a,"b":',
    "back\\slash",
]
_MALFORMED_VALUES = [
    "",
    "N/A",
    "nan",
    "0000-00-00",
    "13/31/2025",
    "2026-02-30T09:00:00",
    "2026",
    "2026-03",
]
# Dates around a non-leap-year February, a DST transition, month ends and the cutoffs used by the queries.
_BASE_DATES = (
    "2025-07-31 2025-12-31 2026-02-28 2026-03-08 2026-03-31 2026-04-30".split()
)
_BASE_DATES += "2026-05-11 2026-06-29 2026-07-10 2026-08-02 2026-08-09".split()


def generate_edge_case_tables(seed: int) -> Records:
    rng = Random(seed)
    tables = {entity.name: _generate_entity_rows(entity, rng) for entity in ENTITIES}
    for patient_index in range(1, _TABLE_SIZES["patients"], 2):
        open_ended_version = {
            "patient_id": f"patient-{patient_index}",
            "effective_from": "2020-01-01",
            "effective_to": None,
        }
        tables["patient_profile_history"].append(
            rng.choice(tables["patient_profile_history"]) | open_ended_version
        )
    return tables | {
        "ingestion_manifest": _manifests(tables, rng),
        "profile_changes": _messages(rng),
        "api_pages": _responses(tables, rng),
    }


def _random_date(rng: Random) -> date:
    return date.fromisoformat(rng.choice(_BASE_DATES)) + timedelta(
        days=rng.randrange(3)
    )


def _random_id(field: str, rng: Random) -> str:
    """Return a random foreign key. About a third are skewed to one hot key, and a few have no parent row."""
    prefix = field.removesuffix("_id")
    return f"{prefix}-{1 if rng.random() < 1 / 3 else rng.randrange(_TABLE_SIZES[f'{prefix}s'] + 1)}"


def _generate_entity_rows(entity: Entity, rng: Random) -> list[dict]:
    times_of_day = [
        "00:00:00",
        "01:59:59",
        "02:30:00",
        "03:00:01",
        "23:59:59",
        "09:00:00+00:00",
    ]
    generators: dict[FieldKind, Callable[[], object]] = {
        FieldKind.DAY: lambda: str(_random_date(rng)),
        FieldKind.TIME: lambda: f"{_random_date(rng)}T{rng.choice(times_of_day)}",
        FieldKind.MONEY: lambda: rng.choice(
            [0.0, 0.07, 19.99, 250.0, rng.randrange(-2000, 90000) / 100]
        ),
        FieldKind.INTEGER: lambda: rng.choice([0, 25, 32, 45] * 8 + [-5, 2**40]),
        FieldKind.FLAG: lambda: rng.random() < 0.4,
    }

    def generate_value(field: str, kind: FieldKind, row_id: int) -> object:
        if rng.random() < 0.04:
            return None
        if kind in (FieldKind.DAY, FieldKind.TIME) and rng.random() < 0.04:
            return rng.choice(_MALFORMED_VALUES)
        if field == f"{entity.name.removesuffix('s')}_id":
            return f"{field.removesuffix('_id')}-{row_id}"
        if field.endswith("_id"):
            return _random_id(field, rng)
        return (
            generators[kind]()
            if kind in generators
            else rng.choice(_VALUES_BY_FIELD.get(field, _EDGE_CASE_STRINGS))
        )

    size = _TABLE_SIZES[entity.name]
    row_ids = [*range(size), *rng.sample(range(2, size), 1 + size // 20)]
    rows = [
        {
            field: generate_value(field, kind, row_id)
            for field, kind in entity.fields.items()
        }
        for row_id in row_ids
    ]
    return rows + rng.sample(rows, 1 + size // 20)


def _manifests(tables: Records, rng: Random) -> list[dict]:
    return [
        make_manifest_entry(
            entity,
            date(2026, 8, day),
            int(len(tables[entity.name]) * factor),
            hour=rng.randrange(2),
        )
        for entity in ENTITIES
        for day in rng.sample(range(7, 12), rng.randrange(1, 5))
        for factor in rng.sample([0, 0.4, 0.5, 1, 1, 2, 2.1], 2)
    ]


def _messages(rng: Random) -> list[dict]:
    messages = [
        {
            "change_id": change_id,
            "patient_id": _random_id("patient_id", rng) if change_id % 17 else None,
            "city": rng.choice(["north", "north", None]),
            "payer_id": rng.choice(["payer-1", "payer-2", None]),
            "change_date": _random_date(rng) if change_id % 13 else None,
            "received_at": datetime(2026, 9, 1),
        }
        for change_id in rng.sample(range(1000), 70)
    ]
    return messages + rng.sample(messages, 10)


def _responses(tables: Records, rng: Random) -> list[dict]:
    """Build API responses with inserts, updates and deletes for four dates and two shards. The third date has broken pagination."""

    def mutate_record(row: dict) -> dict:
        mutated = row | (
            {rng.choice(list(row)): None, "mode": "video"} if rng.random() < 0.2 else {}
        )
        return {
            field: value
            for field, value in mutated.items()
            if value is not None or rng.random() < 0.5
        }

    ingest_dates = [date(2026, 8, 17) + timedelta(weeks=week) for week in range(4)]
    responses = [
        make_api_response(
            CLAIMS, ingest_dates[0], 0, page([{"claim_id": "superseded"}])
        )
    ]
    for ingest_date in ingest_dates:
        for shard in range(2):
            shard_records = {
                name: [mutate_record(row) for row in rows[-30:] if rng.random() < 0.6]
                for name, rows in tables.items()
            }
            responses += make_pull_responses(
                shard_records, ingest_date, page_size=5 + shard, shard=shard
            )
        responses += [
            make_api_response(
                ENCOUNTERS, ingest_date, 1, page([{"encounter_id": "stray"}], 5)
            ),
            make_api_response(
                ENCOUNTERS, ingest_date, 5, page([{"encounter_id": "cut off"}])[:-4]
            ),
            make_api_response(CLAIMS, ingest_date, 0, page([]) + " and more"),
            make_api_response(CLAIMS, ingest_date, 5, page([]), status=503),
            make_api_response(CLAIMS, ingest_date, 10, None),
            make_api_response(Entity("crm", "claims", {}), ingest_date, 0, page([{}])),
        ]
    return responses + [
        make_api_response(CLAIMS, ingest_dates[2], 5, page([{}], next_offset=5)),
        make_api_response(
            CLAIMS, ingest_dates[2], 0, page([{}], next_offset=7), shard=2
        ),
        make_api_response(CLAIMS, ingest_dates[2], 7, page([{}]), shard=3),
    ]
