"""Six small extract files in the export layout of the source systems. All data is synthetic."""

from datetime import date
from pathlib import Path

from cupel import schemas
from cupel.sources.landing import SINGLE_EXPORT_PATHS

DATA_LINES = {
    schemas.CUSTOMERS: [
        "11,K11,Anna,Berg,S,,2020-01-01",
        "11,K11, Ana ,Berg,M,,2021-01-01",
        "12,K12,Bo,Lind,s,m,",
    ],
    schemas.PRODUCTS: [
        "1,PK-DP-P1,Daypack,4,M,2020-01-01,2019-01-01",
        "2,PK-DP-P1,Daypack,5,M,2022-01-01,",
    ],
    schemas.SALES: [
        "O1,P1,11,20240105,20240109,0,,2,10",
        "O2,p1,12,0,0,0,30,3,",
        "O3,P9,12,0,0,0,7,1,-7",
        "END",
    ],
    schemas.DEMOGRAPHICS: ["LEGKN00011,1990-05-17,F", "KN00012,2999-01-01,F"],
    schemas.LOCATIONS: ["KN-00011,DE"],
    schemas.CATEGORIES: ["PK_DP,Packs,Daypacks,No"],
}

EXPECTED_FACT_ROWS = [
    ("O1", 1, 1, date(2024, 1, 5), date(2024, 1, 9), None, 20, 2, 10),
    ("O2", 1, 2, None, None, None, 30, 3, 10),
    ("O3", None, 2, None, None, None, 7, 1, 7),
]


def write_exports(folder: Path) -> str:
    for feed, lines in DATA_LINES.items():
        path = folder / SINGLE_EXPORT_PATHS[feed]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join([",".join(schemas.BRONZE_SCHEMAS[feed].names), *lines])
        )
    return str(folder)
