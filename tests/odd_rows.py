"""A small snapshot of awkward rows. The people, the products and the corrupted lines are made up for the tests."""

import random
from datetime import date, datetime

from cupel import schemas

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
ID_MAX = 2**63 - 1
WIDEST, TOO_WIDE = "𝒳" * 50, "𝒳" * 51


def arrival_time(day: int, hour: int = 0, second: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, 0, second)


CUSTOMERS = [
    (1, "K1", " Ana ", "Berg", " s ", "f", date(2020, 1, 1)),
    (1, "K1", None, "Berg", "M", None, date(2020, 6, 1)),
    (1, "K1", None, "Berg", "M", None, date(2020, 6, 1)),
    (1, "k2 ", "Undated", "Berg", "S", "M", None),
    (2, " K2", "Bo", "Lind\t", "Single", "Female", date(2021, 1, 1)),
    (2, "K3", "Al", "Lind", "M", "M", date(2021, 1, 1)),
    (3, "K3", "ÉMIL", "Škoda", "", "  ", None),
    (4, "  ", "émil", "Skoda", None, "m ", date(1, 1, 2)),
    (5, "", "Émil", "Skodas", "m", "X", date(9999, 12, 31)),
    (6, None, "Émil", "SKODA", "S", "F", date(2022, 2, 2)),
    (7, "K7", "  ", WIDEST, "S", None, date(2022, 2, 2)),
    (7, "K7", "  ", "ﬁ", "S", None, date(2022, 2, 2)),
    (42, "K42", "Cy", "X", "S", None, date(2019, 1, 1)),
    (0, "K0", "Cy", "Y", "S", None, date(2019, 1, 1)),
    (-5, "K-5", "Neg", "Ative", "S", None, date(2019, 1, 1)),
    (ID_MAX, "K42", "Max", "Imum", "S", None, date(2019, 1, 1)),
    (None, "K1", "No", "Body", "S", "F", date(2024, 1, 1)),
    *[(None,) * 7] * 2,
]

DEMOGRAPHICS = [
    ("LEGKN0000000001", date(2000, 2, 29), " F "),
    ("KN0000000001", date(1990, 1, 1), "female"),
    ("KN0000000002", date(2025, 1, 1), "n/a"),
    ("KN0000000002", date(2025, 1, 2), " X "),
    *(
        (f"KN000000000{customer_id}", date(1980, 5, 5), "m")
        for customer_id in (3, 4, 5, 6, 6)
    ),
    ("KN0000100042", date(1900, 1, 1), "Male "),
    ("KN0000000042", date(1970, 1, 1), "  "),
    (" +42 ", None, None),
    ("-0", date(1970, 1, 1), "M"),
    ("-5", date(1970, 1, 1), "M"),
    ("KN0000000007 ", date(1970, 1, 1), "M"),
    *(
        (cid, date(1970, 1, 1), "F")
        for cid in ("7.0", "7\t", "７", "7e0", "", "PENDING", None)
    ),
]

LOCATIONS = [
    ("KN-0000000001", "de"),
    ("KN-0000000001", " USA"),
    ("KN-0000000002", " Spain"),
    ("KN-0000000003", "  "),
    ("KN-0000000004", None),
    ("KN-0000100004", "US"),
    ("KN-0000000099", "Germany"),
    *[("42", "日本")] * 2,
    (None, "DE"),
]

CATEGORIES = [
    ("AA_AA", "Packs", "Daypacks", "Yes"),
    ("bb_bb ", "Tents", None, "No"),
    ("BB_BB", " Tents", "Domes", None),
    (" CC_CC", "Unreached", "Unreached", "No"),
    ("DD_DD", None, "Nameless", "No"),
    (None, "Lost", "Lost", "No"),
]

PRODUCTS = [
    (1, "AA-AA-P1", "Trail Pack", 5, "M", datetime(2020, 1, 1), datetime(2019, 5, 5)),
    (
        2,
        "aa-aa-p1 ",
        "Trail Pack",
        None,
        "r ",
        datetime(2021, 1, 1),
        datetime(2023, 3, 31, 23),
    ),
    (3, "AA-AA-P1", "Trail Pack", -5, " T", datetime(2024, 1, 1), datetime(2019, 5, 5)),
    (4, "BB-BB-P2", "Dome Tent", INT_MAX, "S", datetime(2020, 1, 1), None),
    (5, "BB-BB-P2", "Dome Tent", 7, "S", datetime(2020, 1, 1, 12), None),
    (None, "BB-BB-P2", None, 8, "Z", datetime(2020, 1, 1), datetime(2023, 1, 1)),
    (6, "AA-AA-P3", "Old Pack", 1, None, datetime(2020, 1, 1), datetime(9999, 12, 31)),
    (7, "AA-AA-P4", "Moved", 1, "M", datetime(2020, 1, 1), datetime(2019, 5, 5)),
    (8, "CC-CC-P4", "Moved", 2, "M", datetime(2021, 1, 1), None),
    *[
        (
            9,
            "DD-DD-P5",
            "Twice",
            3,
            "M",
            datetime(2020, 1, 1, 12),
            datetime(2020, 1, 1, 8),
        )
    ]
    * 2,
    (10, " AA-AA-P6", "Shifted", 3, "M", None, None),
    (11, "AA-A", "Short", 3, "M", datetime(1500, 1, 1), None),
    (12, None, "Keyless", 3, "M", datetime(2020, 1, 1), datetime(2019, 1, 1)),
    (13, None, "Keyless", 3, "M", datetime(2021, 1, 1), None),
    (None,) * 7,
]

SALES = [
    *[("O1", "P1", 1, 20240229, 20240301, 20240330, 20, 2, 10)] * 2,
    ("O1", "p2 ", 2, 20230229, 0, None, 20, 2, 0),
    ("o1", " P1", 1, 20230228, 20230227, 1234, None, 2, -10),
    ("O2", "P3", 99, 20230301, 20991231, 20230331, 25, 2, None),
    ("O2", "P4", -1, 20210101, 20210101, 202101011, -7, 2, None),
    ("O3", "", 0, 19000101, -2023011, 20231301, INT_MIN, -1, None),
    ("O3", None, None, 99991231, 10000101, 20230100, 20, 0, None),
    ("O4", "P5", ID_MAX, 20241231, None, 0, INT_MAX, 1000, INT_MIN),
    ("O5", "P1", 42, 20230615, 20230620, 20230619, 20, -2, 10),
    ("O6", "P2", 3, 20240815, 20240820, 20240915, 20, None, 10),
    ("O7", "P9", 77, 15821010, 20240820, 20240915, None, None, None),
    *[(None, "P1", 1, 20220505, 20220506, 20220605, 10, 1, 10)] * 2,
    (None,) * 9,
    *(
        (
            f"B{order}",
            product,
            3 + order % 4,
            20230105 + 100 * order,
            20230109 + 100 * order,
            20240101,
            9,
            3,
            price,
        )
        for order in range(12)
        for product, price in (
            ("P1", 3),
            ("P2", 3 if order else 999),
            ("P3", 30 if order else 1),
            ("P4", 3),
        )
        if order > 2 or product != "P4"
    ),
]

CUSTOMER_UPDATES = [
    (1, "K1", "Older", "Berg", "S", "F", date(2019, 1, 1), arrival_time(9)),
    (2, " K2", "Bo", "Lind\t", "Single", "Female", date(2021, 1, 1), arrival_time(2)),
    (3, None, None, None, None, None, None, arrival_time(3)),
    (6, "K6", "Al", "Tie", "S", "F", date(2025, 1, 5), arrival_time(5)),
    (6, "K6", " Bo", "Tie", "S", "F", date(2025, 1, 5), arrival_time(5)),
    (7, "K7", TOO_WIDE, "Wide", "S", "F", date(2025, 1, 6), arrival_time(6)),
    *[(99, "K99", WIDEST, "New", "m", "m", date(2025, 1, 15), arrival_time(15))] * 2,
    (
        77,
        "K77",
        "Wide",
        "Code",
        "S" + " " * 50,
        "F",
        date(2025, 1, 14),
        arrival_time(14, 23),
    ),
    (8, "K8", "Small", "Id", "S", "F", date(2025, 1, 20), arrival_time(28)),
    (None, "K0", "No", "Id", "S", "F", date(2025, 1, 1), arrival_time(1)),
]

PRODUCT_UPDATES = [
    (20, "AA-AA-P1", "Trail Pack", 6, "M", datetime(2025, 1, 1), None, arrival_time(1)),
    (4, "BB-BB-P2", "Dome Tent", 1, "S", datetime(2020, 1, 1), None, arrival_time(2)),
    (
        4,
        "BB-BB-P2",
        "Dome Tent",
        2,
        "S",
        datetime(2020, 1, 1),
        datetime(2024, 12, 31),
        arrival_time(20),
    ),
    (
        4,
        "BB-BB-P2",
        "Dome Tent",
        None,
        "S",
        datetime(2020, 1, 1),
        datetime(2024, 12, 30),
        arrival_time(20),
    ),
    (9, "AA-AA-P9", "Renumbered", 3, "M" + " " * 49, None, None, arrival_time(3)),
    (13, "AA-AA-P7", "Keyed", 3, "M", datetime(2021, 1, 1), None, arrival_time(27)),
    (6, "AA-AA-P3", TOO_WIDE, 1, TOO_WIDE, datetime(2020, 1, 1), None, arrival_time(4)),
    (None, "AA-AA-P8", "No id", 1, "M", datetime(2025, 1, 1), None, arrival_time(5)),
]

SALES_UPDATES = [
    ("O1", "P2", 1, 20250102, 0, 20250201, 5, 1, 5, arrival_time(2)),
    *[("O1", "P1", 1, 20240229, 20240301, 20240330, 30, 3, 10, arrival_time(27))] * 2,
    ("O1", "P4", 1, None, 0, 0, None, None, None, arrival_time(27)),
    ("O4", "P9", 99, 20250113, 0, 0, 5, 1, 5, arrival_time(14)),
    ("N1", "P9", 99, 20250113, 0, 0, 5, 1, 5, arrival_time(13, 23, 59)),
    ("N1", "P9", 99, 20250113, 0, 0, 5, 1, 5, arrival_time(15)),
    ("N2", None, 8, 20250230, 0, 0, 5, 1, 5, arrival_time(27, 12)),
    ("N3", "p1 ", -1, 20240101, 0, 0, 5, -1, 5, arrival_time(28)),
    *[(None, "P1", 77, 20250101, 0, 0, 5, 1, 5, arrival_time(1))] * 2,
    (*(None,) * 9, arrival_time(10)),
]

EXTRACT_FILES = {
    (schemas.CUSTOMERS, "people 100%+1.csv"): [
        "\ufeffid,key,first,last,marital,gender,created\r",
        '1,K1, Ana ,"Berg",S,,2020-01-01\r',
        f" +002 ,K2,{WIDEST},,M,F,0001-01-01\r",
        f"3,K3,{TOO_WIDE},,M,F,not a date\r",
        '4,K4,"Berg, Ana",,M,F,2020-01-01\r',
        *(
            f"5,K5,,,,,{day}\r"
            for day in (
                "2023-02-29",
                "0000-01-01",
                "2020-1-1",
                " 2020-01-01",
                "2020-01-01\r",
            )
        ),
        "9223372036854775808,,,,,,\r",
        "\r",
    ],
    (schemas.PRODUCTS, "_products=all.csv"): [
        "",
        "1,AA-AA-P1,Trail\rPack,5,M,2020-01-01 23:59:59,",
        "2,AA-AA-P2,Dome Tent,,,2020-01-01,2019-01-01",
        *(
            f"3,,,,,2020-01-01{time},"
            for time in (" 24:00:00", " 10:00:60", "T10:00:00", " 10:00")
        ),
    ],
    (schemas.SALES, "header_fits.csv"): [
        "H1,P1,1,20240101,0,0,1,1,1",
        *["O1,p1 ,1,20240101,0,,20, 2 ,010"] * 2,
        "\ufeffO2,P9,2,20230230,0,0,-2147483648,-0,+8",
        ",,,,,,,,",
        *(
            f"O3,P1,1,0,0,0,{amount},1,1"
            for amount in ("2147483648", "1.0", "1e3", " ", "\t1", "+", "１", "1 1")
        ),
    ],
    (schemas.SALES, "ten_bad.csv"): [
        "header",
        "O4,P2,7,20240101,0,0,1,1,1",
        *[""] * 10,
    ],
    (schemas.SALES, "eleven_bad.csv"): [
        "header",
        "O5,P2,1,20240101,0,0,1,1,1",
        *["END"] * 11,
    ],
    (schemas.SALES, "größe.csv"): ["header"],
    (schemas.DEMOGRAPHICS, "births.csv"): [
        "cid,bdate,gen",
        "KN0000000001,1990-01-01,f",
        "cid,bdate,gen",
    ],
    (schemas.CATEGORIES, "categories.csv"): [
        "id,cat,subcat,maintenance",
        "AA_AA,Packs,,Yes",
        ",,,",
    ],
}

EXTRACT_LINES = [
    (feed, file_name, line_no, text)
    for (feed, file_name), lines in EXTRACT_FILES.items()
    for line_no, text in enumerate(lines, start=1)
]

EDGE_CASE_TABLES = {
    schemas.CUSTOMERS: CUSTOMERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.SALES: SALES,
    schemas.DEMOGRAPHICS: DEMOGRAPHICS,
    schemas.LOCATIONS: LOCATIONS,
    schemas.CATEGORIES: CATEGORIES,
    schemas.CUSTOMER_UPDATES: CUSTOMER_UPDATES,
    schemas.PRODUCT_UPDATES: PRODUCT_UPDATES,
    schemas.SALES_UPDATES: SALES_UPDATES,
    schemas.EXTRACT_LINES: EXTRACT_LINES[::-1],
    schemas.ERASURE_REQUESTS: [
        (customer, arrival_time(day))
        for day, customer in enumerate([1, 3, 1, None, -1, 99], 1)
    ],
}


def generate_fuzzed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate three times as many rows by sampling each column of the edge-case tables independently.

    The low cardinality produces combinations of ties, duplicate keys and nulls that handwritten cases would miss.
    """
    rng = random.Random(seed)
    tables = {
        name: [
            tuple(rng.choice(column) for column in zip(*rows, strict=True))
            for _ in range(3 * len(rows))
        ]
        for name, rows in EDGE_CASE_TABLES.items()
    }
    tables[schemas.EXTRACT_LINES] = [
        (feed, file_name, line_no, text)
        for (feed, file_name), lines in EXTRACT_FILES.items()
        for line_no, text in enumerate(
            rng.choices(lines, k=rng.randint(1, 20)), start=1
        )
    ]
    return tables
