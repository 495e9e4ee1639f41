"""Generate feeds from small pools of edge-case values to produce many ties, duplicates and nulls.

All names, keys and malformed lines are synthetic test data.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tallyhouse.schemas import CUSTOMERS, SALES, Feed

MISSING_VALUES = [None, "", "N/A", "null"]
CUSTOMER_IDS = [None, -1, 0, 2**62, *range(1, 36)]
SALES_CUSTOMER_IDS = [*CUSTOMER_IDS, 98, *[1] * 20]
LATE_ARRIVING_CUSTOMER_IDS = [*SALES_CUSTOMER_IDS, *[90, 91, 92, 93] * 5]
CUSTOMER_KEYS = [
    *MISSING_VALUES,
    "ck1",
    " CK1",
    *(f"CK{number}" for number in range(40)),
]
FIRST_NAMES = [
    *MISSING_VALUES,
    " ",
    " NA ",
    "Ann",
    "ann ",
    "Anna",
    "ÅNN",
    "Ånn",
    "An😀",
    "\tAnn",
    "Ann\\",
]
LAST_NAMES = [
    None,
    "Lee",
    "Lee",
    "Le",
    " Lee",
    "Lee\xa0",
    'Lee, "Jr"',
    "x" * 300,
    "x" * 299,
]
RECORD_DATES = [
    *MISSING_VALUES,
    "2021-05-01",
    "2022-01-31",
    "2023-02-28",
    "2024-02-29",
    "9999-12-31",
]
INVALID_DATES = ["soon", "2025-02-30", "2024-1-5", " 2024-01-05", "0000-01-01"]
BIRTH_DATES = [
    *["1980-02-29", "1900-01-01"] * 9,
    "1914-03-01",
    "1677-09-22",
    "2262-04-12",
]
COUNTRIES = [
    *MISSING_VALUES,
    "NA",
    " ",
    "Aland",
    "ALAND",
    "Aland ",
    "Évia",
    "AL",
    "😀",
    "～",
]
PRODUCT_NAMES = [*MISSING_VALUES, "Pan", "Pan ", 'Pan 12", red', "Pot\nlid", "Rake"]
PRODUCT_KEYS = [
    *MISSING_VALUES,
    *("AA", "AA-", "aa-bb-1", "AA-BB-1 "),
    *(
        f"{family}-{item}"
        for family in ("AA-BB", "AA-CC", "DD-EE", "FF-GG")
        for item in range(4)
    ),
]
ORDER_NUMBERS = [
    *MISSING_VALUES,
    " O1",
    *["BULK"] * 30,
    *(f"O{number}" for number in range(70)),
]
INVALID_DATE_INTS = [
    None,
    0,
    -20230101,
    44927,
    2022071,
    20230229,
    20231301,
    20230100,
    99991231,
]
DATE_INTS = [
    *(
        year * 10000 + month_day
        for year in (2022, 2023, 2024)
        for month_day in (101, 107, 108, 228, 301, 701)
    ),
    *(20191231, 20240229, 20240630, 20241231, 20250101),
]
AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    -10.0,
    0.005,
    0.015,
    0.1,
    0.2,
    1.005,
    10.0,
    10.005,
    1234.5,
]
CATEGORY_ROWS = [
    ("AA_BB", "Kitchen", "Pans", "Yes"),
    ("AA_BB", "Kitchen", "Pans", "Yes"),
    ("AA_CC", "Kitchen", None, "yes"),
    ("AA_CC", "Garden", "Pots", "No"),
    ("DD_EE", "N/A", "Inks", "No "),
    ("AA", "Misc", "Misc", None),
    ("ZZ_ZZ", "Pets", "Cages", "No"),
    (None, "Unsorted", "Unsorted", "No"),
]


class EdgeCaseRowGenerator(Random):
    """Random generator of edge-case rows for each feed."""

    def customer(
        self, customer_ids: list = CUSTOMER_IDS, dates: list = RECORD_DATES
    ) -> tuple:
        code_pools = ["M", "S", "s", None, "NA"], ["M", "F", "f", "Female", None]
        return self._one_of_each(
            customer_ids, CUSTOMER_KEYS, FIRST_NAMES, LAST_NAMES, *code_pools, dates
        )

    def product(self) -> tuple:
        ids = [None, *range(45)]
        keys = [*PRODUCT_KEYS[:-1], "UNSOLD"]
        product_lines = ["R ", None]
        return self._one_of_each(
            ids, keys, PRODUCT_NAMES, AMOUNTS, product_lines, RECORD_DATES, RECORD_DATES
        )

    def sale(self, customer_ids: list = SALES_CUSTOMER_IDS) -> tuple:
        date_pools = [DATE_INTS * 2 + INVALID_DATE_INTS] * 3
        measure_pools = AMOUNTS, [None, -1, 0, 1, 1, 2, 3], AMOUNTS
        return self._one_of_each(
            ORDER_NUMBERS, PRODUCT_KEYS, customer_ids, *date_pools, *measure_pools
        )

    def demographics(self) -> tuple:
        genders = ["Male", "Female", "F", "male", ""]
        return self._erp_key("NASA"), *self._one_of_each(
            BIRTH_DATES + INVALID_DATES, genders
        )

    def location(self) -> tuple:
        return self._erp_key("-"), self.choice(COUNTRIES)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def updates(self, records: list[tuple]) -> list[tuple]:
        timestamps = [datetime(2025, 1, 1) + timedelta(days=day) for day in range(20)]
        return [
            (index, self.choice(timestamps), *record)
            for index, record in enumerate(records)
        ]

    def branch_lines(self, feed: Feed, records: list[tuple]) -> list[tuple]:
        """Render the records in several valid and invalid CSV layouts, with some malformed lines."""
        columns = list(feed.columns)
        plain_header = ",".join(columns)
        extended_columns = ["note", *columns, "", "note", columns[0]]
        files = {
            "plain": (plain_header, columns),
            "marked": (
                "\N{BYTE ORDER MARK}" + ",".join(f'"{name}"' for name in columns),
                columns,
            ),
            "reversed": (",".join(reversed(columns)), columns[::-1]),
            "extras": (",".join(extended_columns), extended_columns),
            "upper_case": (plain_header.upper(), columns),
            "ill_quoted": (plain_header + ',"', columns),
            "blank_header": ("\N{BYTE ORDER MARK}", columns),
            "no_header": (None, columns),
        }
        rows = [("header_only", 1, plain_header)]
        for name, (header, layout) in files.items():
            lines = [
                header,
                *(self._line(dict(zip(columns, row)), layout) for row in records),
            ]
            rows += [
                (name, *numbered_line) for numbered_line in enumerate(lines, start=1)
            ]
        return [row for row in rows if None not in row]

    def _one_of_each(self, *pools: list) -> tuple:
        return tuple(map(self.choice, pools))

    def _erp_key(self, token: str) -> str | None:
        key = self.choice(CUSTOMER_KEYS)
        return key and self.choice(
            [key, token + key, key[:1] + token + key[1:] + token]
        )

    def _line(self, record: dict, layout: list[str]) -> str:
        text = ",".join(self._field(record.get(name, "note")) for name in layout)
        malformed_lines = [
            "",
            " ",
            f"{text},",
            f'{text}"',
            f'"{text}',
            text.rpartition(",")[0],
        ]
        return self.choice([*[text] * 20, *malformed_lines, ",".join(layout)])

    def _field(self, value: object) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, int):
            text = self.choice(
                [*["{}"] * 20, "{}.0", "{}.00", "{}.5", " {}", "{}."]
            ).format(text)
        needs_quotes = '"' in text or "," in text or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every feed, keyed by feed name."""
    generator = EdgeCaseRowGenerator(seed)
    products = [generator.product() for _ in range(60)]
    dirty_customers = [
        generator.customer(LATE_ARRIVING_CUSTOMER_IDS, RECORD_DATES * 3 + INVALID_DATES)
        for _ in range(150)
    ]
    tables = {
        "cust_info": [generator.customer() for _ in range(60)],
        "prd_info": products[:50],
        "prd_info_next": products[10:],
        "sales_details": [generator.sale() for _ in range(1200)],
        "cust_az12": [generator.demographics() for _ in range(70)],
        "loc_a101": [generator.location() for _ in range(60)],
        "px_cat_g1v2": CATEGORY_ROWS,
        "cust_info_updates": generator.updates(dirty_customers),
        "sales_updates": generator.updates(
            [generator.sale([*LATE_ARRIVING_CUSTOMER_IDS, 99]) for _ in range(200)]
        ),
    }
    return {name: generator.with_copies(rows) for name, rows in tables.items()} | {
        "sales_csv": generator.branch_lines(
            SALES, [generator.sale() for _ in range(40)]
        ),
        "cust_csv": generator.branch_lines(CUSTOMERS, dirty_customers[:40]),
        "country_codes": [
            (generator.location()[1], generator.location()[1]) for _ in range(5)
        ],
    }
