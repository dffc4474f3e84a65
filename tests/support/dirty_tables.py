"""Synthetic source tables, far dirtier than real data: nulls, malformed strings, duplicates and hot keys."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from epiframe.codes import AGE_BANDS
from epiframe.sources.schemas import CARE_GROUP_TARGETS
from tests.support.tables import (
    STATES,
    admission,
    death,
    dose,
    municipality,
    stay,
    write_tables,
)

_STATES = [state["uf"] for state in STATES]
_MUNICIPALITY_CODES = [f"1000{number:02d}" for number in range(40)]

# Synthetic test values that are intentionally malformed.
_DIRTY_STATES = [
    "",
    "sp",
    "MG ",
    " ",
    "XX",
    'A"B',
    "A,B",
    "A\nB",
    "\\",
    "𝔸",
    "Ａ",
    "null",
]
_DIRTY_PARTITION_VALUES = ["ZZ", "a/b=c%20", "", "01", "x y"]
_DIRTY_DOSE_DATES = [
    *[
        "",
        "2025-13-45",
        "2026-02-30",
        "2025-6-1",
        "2025-06",
        "2026",
        "15/05/2025",
        "2025-06-1 ",
        "0000-01-01",
    ],
    *[
        "2026-05-31",
        "2026-05-31 10:00:00",
        "2025-05-01T08:00",
        "2025-07-01x",
        "2025-08-01\n",
    ],
]
_DIRTY_VACCINE_NAMES = [
    *[
        "",
        "Hepatite B",
        "Influênza",
        "Antigripal",
        " gripe ",
        "Haemophilus influenzae b",
    ],
    *["GRIPE 𝔸", "GRIPE Ａ", 'Influenza "alta"\ndose', "nota " * 600 + "influenza"],
]
_DIRTY_AGES = [
    *["30.9", "007", " 61 ", "-1", "-0.5", "999", "120", "120.5", ".5", "12.", "+18"],
    *["", "4,5", "dez", "1e2", "30d", "NaN", "9" * 25, "5\n", "٣٠"],
]
_DIRTY_ICD_CODES = [
    "",
    "j101",
    " J111",
    "J111 ",
    "J10.1",
    "*J110",
    "J1",
    "J10",
    "J19",
    "J08",
]
_DIRTY_COMPACT_DATES = [
    *[
        "00000000",
        "20250230",
        "31022025",
        "22050610",
        "01012205",
        "00000101",
        "01010000",
    ],
    *["", "2025-06-15", "1052025", "2025061 ", "+2025061", "202506150"],
]


class _RandomDataGenerator(random.Random):
    def dirty(self, clean_value, *dirty_values):
        """Return the clean value with 80% probability, otherwise None or one of the dirty values."""
        return (
            clean_value if self.random() < 0.8 else self.choice([None, *dirty_values])
        )

    def day(self) -> date:
        return date(2025, 3, 1) + timedelta(days=self.randrange(480))

    def extract(self, event_date: date) -> dict:
        is_clean = self.random() < 0.95
        return {
            "ano": (
                str(event_date.year)
                if is_clean
                else self.choice(["2024", "2026", "25"])
            ),
            "uf": self.choice(
                [*_STATES, "SP", "SP"] if is_clean else _DIRTY_PARTITION_VALUES
            ),
        }

    def town(self) -> str | None:
        return self.dirty(
            _MUNICIPALITY_CODES[int(36 * self.random() ** 2)], "", "999999"
        )

    def diagnosis(self) -> str | None:
        return self.dirty(
            self.choice(["J101", "J111", "J189", "J09", "A09"]), *_DIRTY_ICD_CODES
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_dirty_doses(count: int = 3000) -> list[dict]:
    rng = _RandomDataGenerator(1)
    rows = []
    for _ in range(count):
        event_date = rng.day()
        entered_at = datetime.combine(event_date, time()) + timedelta(
            days=rng.choice([-1, 0, 0, 1, 7, 8, 30, 31, 200])
        )
        rows.append(
            dose(
                co_documento=rng.randrange(count),
                dt_vacina=rng.dirty(event_date.isoformat(), *_DIRTY_DOSE_DATES),
                ds_vacina=rng.dirty("Influenza trivalente", *_DIRTY_VACCINE_NAMES),
                co_dose_vacina=rng.dirty(rng.choice("1129"), "6"),
                sg_uf_paciente=rng.dirty(rng.choice(_STATES), *_DIRTY_STATES),
                co_municipio_paciente=rng.town(),
                co_municipio_estabelecimento=rng.town(),
                tp_sexo_paciente=rng.dirty(rng.choice("FM"), "I", "f", ""),
                co_raca_cor_paciente=rng.dirty(rng.choice("12345"), "99", "01", ""),
                nu_idade_paciente=rng.dirty(str(rng.randrange(90)), *_DIRTY_AGES),
                co_vacina_grupo_atendimento=rng.dirty(str(rng.randrange(14))),
                ds_vacina_grupo_atendimento=rng.dirty(
                    f"Grupo {rng.randrange(14)}", "", "grupo 1 "
                ),
                co_paciente=rng.dirty(
                    rng.choice([0, rng.randrange(500), rng.randrange(500)])
                ),
                co_lote_vacina=rng.dirty(
                    f"L{int(1 / (rng.random() + 0.001))}", "", " ", " l1 "
                ),
                st_documento=rng.dirty("final", "cancelado", "cancelado", "Cancelado"),
                co_troca_documento=rng.choice([None, None, rng.randrange(count + 100)]),
                dt_entrada_rnds=rng.dirty(
                    entered_at + timedelta(seconds=rng.random() * 86_400),
                    datetime(2026, 6, 1),
                ),
                mes=rng.choice([f"{event_date:%m}"] * 9 + ["12"]),
                **rng.extract(event_date),
            )
        )
    return rng.with_copies(rows + [dose()] * (count // 4))


def generate_dirty_admissions(count: int = 1500) -> list[dict]:
    rng = _RandomDataGenerator(2)
    rows = []
    for _ in range(count):
        event_date = rng.choice(
            [rng.day(), date(2025, 7, 1) + timedelta(days=rng.randrange(20))]
        )
        partition = rng.extract(event_date)
        is_undated = partition in (
            {"ano": "2026", "uf": "BA"},
            {"ano": "25", "uf": "ZZ"},
        )
        raw_date = (
            None
            if is_undated
            else rng.dirty(f"{event_date:%Y%m%d}", *_DIRTY_COMPACT_DATES)
        )
        admission_id = rng.choice([0, rng.randrange(600), rng.randrange(600)])
        record = admission(
            sp_naih=admission_id,
            sp_cidpri=rng.diagnosis(),
            sp_dtinter=raw_date,
            sp_m_pac=rng.town(),
        )
        rows.append(record | partition)
    return rng.with_copies(rows)


def generate_dirty_stays(count: int = 1000) -> list[dict]:
    rng = _RandomDataGenerator(3)
    rows = []
    for _ in range(count):
        event_date = rng.day()
        rows.append(
            stay(
                n_aih=rng.choice([0, rng.randrange(600), rng.randrange(600)]),
                diag_princ=rng.diagnosis(),
                dt_inter=rng.dirty(f"{event_date:%Y%m%d}", *_DIRTY_COMPACT_DATES),
                dt_saida=rng.dirty(
                    f"{event_date + timedelta(days=rng.randrange(-2, 25)):%Y%m%d}",
                    *_DIRTY_COMPACT_DATES,
                ),
                munic_res=rng.town(),
                idade=rng.dirty(rng.randrange(95), 999, -1, 120, 121),
                sexo=rng.dirty(rng.choice("FM"), "I"),
                uti_dias=rng.dirty(rng.choice([0, 0, 3]), -1),
                morte=rng.dirty(rng.choice([0, 0, 0, 1]), 2),
                **rng.extract(event_date),
            )
        )
    return rng.with_copies(rows)


def generate_dirty_deaths(count: int = 800) -> list[dict]:
    rng = _RandomDataGenerator(4)
    rows = []
    for _ in range(count):
        event_date = rng.day()
        partition = rng.extract(event_date)
        is_undated = partition == {"ano": "2025", "uf": "AM"}
        rows.append(
            death(
                numerodo=rng.randrange(count),
                causabas=rng.diagnosis(),
                dtobito=(
                    None
                    if is_undated
                    else rng.dirty(f"{event_date:%d%m%Y}", *_DIRTY_COMPACT_DATES)
                ),
                codmunres=rng.town(),
                idade=rng.dirty(
                    f"{rng.randrange(380, 510)}",
                    "",
                    "45",
                    "999",
                    "011",
                    "599",
                    "4a0",
                    "4300",
                ),
                atestado=rng.dirty(
                    "/".join(rng.diagnosis() or "" for _ in range(rng.randrange(4))),
                    "/",
                ),
                **partition,
            )
        )
    return rng.with_copies(rows)


def write_dirty_tables(data_dir: Path) -> str:
    rng = _RandomDataGenerator(5)
    municipalities = [
        municipality(
            code,
            population=rng.dirty(500 * rng.randrange(1, 12), 0),
            state=rng.choice([*_STATES, "ZZ"]),
            elderly=rng.dirty(rng.randrange(400), 0),
        )
        for code in _MUNICIPALITY_CODES
    ]
    population_groups = [
        {
            "uf": state,
            "faixa_etaria": band,
            "sexo": sex,
            "populacao": 0 if state == "BA" else rng.randrange(4) * 300,
        }
        for state in _STATES
        for band in AGE_BANDS
        for sex in "FM"
        if rng.random() < 0.9
    ]
    care_group_targets = [
        dict(
            zip(
                CARE_GROUP_TARGETS.columns,
                (state, str(code), rng.dirty(f"Grupo {code}"), rng.dirty(code * 3, 0)),
            )
        )
        for state in _STATES
        for code in range(2, 16)
    ]
    return write_tables(
        data_dir,
        doses=generate_dirty_doses(),
        admissions=generate_dirty_admissions(),
        hospital_stays=generate_dirty_stays(),
        deaths=generate_dirty_deaths(),
        municipalities=municipalities,
        population_groups=population_groups,
        care_group_targets=care_group_targets,
    )
