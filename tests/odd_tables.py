"""Small source tables of edge cases. All values, including the malformed CSV lines, are synthetic.

Every non-key column has nulls and every double column has NaN. The data is skewed: one parcel and
one ZIP code each cover a third of their tables, and in each table that allows duplicates, one
record makes up a third of the rows.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tableprep.plans.classification_prep import (
    SUBSCRIBER_ANSWERS,
    SUBSCRIBER_CATEGORIES,
)
from tableprep.plans.housing import BUILDING_ATTRIBUTES
from tableprep.plans.property_prep import MEASURES

ROWS = 360
FIRST_PARCEL_ID = 2**53
HOT_ROW, COPIED_ROW = 3, 20

EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "",
    " ",
    "NULL",
    "b.c",
    "x`y",
    'say "hi", \\',
    "two\nlines",
    "é",
    "🏠",
    "ｚ",
]
BAD_DATES = ["", "0000-00-00", "2017-02-30", "2017-1-5", "\\N"]
DATES = ["2017-01-15", "2017-06-30", "2017-12-31", *BAD_DATES]
HEADER = ",customer_id,gender,age,annual_income,spending_score"
EDGE_CASE_LINES = [
    '0,1,"Other, ""quoted""",30,12.50,5',
    '"","2","","","",""',
    ",,,,,",
    "0,-3, ,-0,-1.5,007",
    "0,4,Male,thirty,40,5",
    "0,5,Male,30,40.,5",
    "0,6,Male, 30,40,5",
    '0,7,Ma"le,30,40,5',
    '0,8,"Male"x,30,40,5',
    "0,1234567890123456789,Male,30,40,5",
    "0,9,Male,30,40",
    "0,10,Male,30,40,5,6",
    "0,11,Male,30,40,5\u2028",
    "0,12,Male,30,40,5\n",
    "0,13,Ma\rle,30,40,5",
    '0,14,"' + 'long ""' * 5000 + '",30,40,5',
    HEADER,
    " ",
    "",
    None,
]

Columns = dict[str, list]


class _TableFactory:
    def __init__(self, schemas_dir: str):
        self.random = np.random.default_rng(7)
        self.schemas_dir = schemas_dir

    def pick(self, choices: list) -> list:
        return [choices[i] for i in self.random.integers(len(choices), size=ROWS)]

    def amounts(self, median: float) -> list:
        return np.round(median * self.random.lognormal(0, 0.3, ROWS), 1).tolist()

    def hours(self) -> list:
        offsets = pd.to_timedelta(self.random.integers(24 * 100, size=ROWS), unit="h")
        return list(pd.Timestamp("2017-05-01") + offsets)

    def table(
        self, name: str, null_rates: dict[str, float] | None = None, **overrides: list
    ) -> Columns:
        """Generate any columns not in ``overrides``, and add nulls or NaN to all but the first."""
        columns = {}
        for i, field in enumerate(pq.read_schema(f"{self.schemas_dir}/{name}.parquet")):
            is_double = field.type == pa.float64()
            if field.name in overrides:
                values = overrides[field.name]
            elif field.type == pa.string():
                values = self.pick(EDGE_CASE_STRINGS)
            else:
                values = self.amounts(100) if is_double else self.pick([1, 2, 3, 9])
            null_mask = self.random.random(ROWS) < (
                i and (null_rates or {}).get(field.name, 0.025)
            )
            nulls = self.pick([None, float("nan") if is_double else None])
            columns[field.name] = [
                na if masked else v for v, na, masked in zip(values, nulls, null_mask)
            ]
        return columns


def _with_duplicates(columns: Columns) -> Columns:
    return {
        name: values + values[:10] + [values[COPIED_ROW]] * (ROWS // 2)
        for name, values in columns.items()
    }


def _make_properties(factory: _TableFactory, parcel_ids: list[int]) -> Columns:
    area = factory.amounts(1500)
    bathrooms = factory.pick([0.0, -0.0, 1.0, 1.5, 2.0, 2.0, 3.0, 4.0])
    # These must differ, or the transactions' IQR would be zero and trimming would drop every row.
    bathrooms[HOT_ROW], bathrooms[COPIED_ROW] = 2.0, 3.0
    sparse_null_rates = {
        field.name: 0.8
        for field in pq.read_schema(f"{factory.schemas_dir}/properties_2017.parquet")
        if field.type == pa.float64() and field.name not in MEASURES
    }
    return factory.table(
        "properties_2017",
        sparse_null_rates
        | {
            "basementsqft": 1.0,
            "fullbathcnt": 0.7,
            "garagecarcnt": 0.02,
            "unitcnt": 0.3,
        },
        parcelid=parcel_ids,
        propertylandusetypeid=factory.pick([261] * 6 + [279, 312, 370, 999]),
        regionidzip=factory.pick([7] * 30 + list(range(100, 160))),
        bathroomcnt=bathrooms,
        bedroomcnt=factory.pick([0.0, 1.0, 2.0, 3.0, 4.0]),
        roomcnt=factory.pick([0.0] * 9 + [-0.0, 5.0]),
        unitcnt=factory.pick([1.0] * 9 + [2.0]),
        poolcnt=[0.1] * ROWS,
        fips=factory.pick([6037.0, 6037.0, 6059.0, 6059.7, 6111.0, 6120.0]),
        yearbuilt=factory.pick([float(year) for year in range(1940, 2016)]),
        longitude=[-1.18e8 - x for x in factory.amounts(1e5)],
        calculatedfinishedsquarefeet=area,
        taxvaluedollarcnt=[
            200 * x + noise for x, noise in zip(area, factory.amounts(1e5))
        ],
    )


def _make_customer_files(factory: _TableFactory) -> Columns:
    customers = zip(
        factory.pick(["a", "A", "b.c", "unseen", ""]),
        factory.amounts(40),
        factory.amounts(60),
    )
    valid_lines = [
        f"{i},{i},{gender},{int(age)},{income},{i % 99}"
        for i, (gender, age, income) in enumerate(customers)
    ]
    files = {
        "plain.csv": [HEADER, *valid_lines, *valid_lines[:5]],
        "odd lines/é=1%.csv": [HEADER, *EDGE_CASE_LINES],
        "顧客" * 60 + ".csv": [HEADER, valid_lines[0]],
        "007": ["0,1,Male,30,40,5", "0,1,Male,30,40,5"],
        "": [None, "junk"],
        "header only.csv": ["other,header"],
    }
    records = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return dict(zip(["file_name", "line_no", "line_text"], map(list, zip(*records))))


def make_edge_case_tables(schemas_dir: str) -> dict[str, Columns]:
    """Generate column data for every source table, using the schemas in ``schemas_dir``."""
    factory = _TableFactory(schemas_dir)
    ids = list(range(ROWS))
    parcel_ids = [FIRST_PARCEL_ID + i for i in ids]
    parcel_id_pool = parcel_ids + [parcel_ids[HOT_ROW]] * (ROWS // 2) + [1, 2, 3]
    answers = {
        name: factory.pick(["Yes", "No", "No phone service"])
        for name in SUBSCRIBER_ANSWERS
    }
    transactions = factory.table(
        "predictions_2017",
        id=ids,
        parcelid=parcel_ids[:30] + factory.pick(parcel_id_pool)[30:],
        logerror=factory.random.standard_t(2, ROWS).tolist(),
        transactiondate=factory.pick(DATES),
        loaded_at=factory.hours(),
    )
    scores = factory.table(
        "model_scores",
        score_id=ids,
        parcelid=factory.pick(parcel_id_pool),
        model_name=factory.pick(["line", "Line", ""]),
        scored_at=factory.hours(),
    )
    subscribers = factory.table(
        "subscribers",
        customer_id=[f"account {i}" for i in ids],
        tenure=factory.pick(list(range(60))),
        total_charges=factory.pick(
            ["12.5", "300", " 7 ", "-1", " ", "", "  ", "1,200", "1e3", "5."]
        ),
        **{name: factory.pick(EDGE_CASE_STRINGS[:8]) for name in SUBSCRIBER_CATEGORIES},
        **answers
        | {"paperless_billing": factory.pick(["Yes", "yes", "No internet service"])},
    )
    return {
        "properties_2017": _make_properties(factory, parcel_ids),
        "predictions_2017": _with_duplicates(transactions),
        "model_scores": _with_duplicates(scores),
        "subscribers": _with_duplicates(subscribers),
        "unique_properties": {"parcelid": factory.pick(parcel_id_pool)},
        "propertylandusetype": {
            "propertylandusetypeid": [261, 279, 312, 370, 380],
            "propertylandusedesc": [
                "House",
                "cluster home",
                "Cluster Home",
                None,
                "Unused",
            ],
        },
        "heatingorsystemtype": {
            "heatingorsystemtypeid": [1, 2, 3, 4],
            "heatingorsystemdesc": ["Stove", "None", None, "Stove"],
        },
        "building_types": {
            "kind": BUILDING_ATTRIBUTES
            + BUILDING_ATTRIBUTES[:2]
            + BUILDING_ATTRIBUTES[:1],
            "typeid": [1, 1, 1, 1, 1, 2, 2, 3],
            "typedesc": EDGE_CASE_STRINGS[:8],
        },
        "mall_customers": factory.table(
            "mall_customers",
            customer_id=ids,
            age=factory.pick([*range(18, 70), 999]),
            annual_income=factory.pick([*range(15, 130), 60_000]),
            spending_score=factory.pick(list(range(101))),
        ),
        "mall_customer_csv": _make_customer_files(factory),
        "passengers": factory.table(
            "passengers", passenger_id=ids, survived=[7, *factory.pick([0, 0, 1])[1:]]
        ),
        "flowers": factory.table("flowers", measurement_id=ids),
    }


def write_tables(
    output_dir: Path, schemas_dir: str, tables: dict[str, Columns]
) -> None:
    """Write each table as a Parquet file, using the schemas in ``schemas_dir``."""
    for name, columns in tables.items():
        schema = pq.read_schema(f"{schemas_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pydict(columns, schema), output_dir / f"{name}.parquet"
        )
