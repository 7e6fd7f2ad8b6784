"""Edge-case rows that exercise each table's constraints.

All data is synthetic, including the names, phone numbers and malformed lines.
"""

from tests.support import HEADER, SAMPLE_SALES, make_line_records, make_staged_records

BIG_ID = 2**62
MAX_PRICE = "99999999999999.9900"


def _make_sale_record(sale_id, **overrides):
    defaults = {
        "id": sale_id,
        "auto": "Alto Nova, red",
        "gasoline_consumption": "7.5",
        "price": "10000",
        "sale_date": "2022-03-01",
        "person_name": "Ann Lee",
        "phone": "+1-555-0101",
        "discount": "0",
        "brand_origin": "Germany",
        "loaded_at": "2022-03-08T23:59:59.999999",
    }
    return list({**defaults, **overrides}.values())


_EDGE_CASE_TEXTS = [
    None,
    "",
    ",",
    " Alto Nova, red",
    "Alto",
    "Alto, red",
    "Alto , red",
    "Alto  , red",
    "Alto Nova",
    "Alto\tNova,red",
    "Alto  Nova , Red, demo",
    "Alto No\nva, red\n",
    'Alto Nova 19", crème',
    "🚗 Ünï, 色",
    "￮ Nova, red",
    "Alto Nova," + "c" * 30 + "   ",
    "Alto Nova, " + "c" * 30,
    "Alto " + "é" * 50 + ", red",
    "Alto " + "m" * 3000 + ", red",
    "B" * 51 + " Nova, red",
]
_EDGE_CASE_DISCOUNTS = [
    None,
    "-5",
    "0.125",
    "0.995",
    "1",
    "99.9999",
    "100",
    "120",
    "99999999.9949",
    "99999999.995",
    "-99999999.995",
]
_EDGE_CASE_CUSTOMERS = [
    (None, "+1-555-0101"),
    ("Ann Lee", None),
    ("", ""),
    ("null", "unknown"),
    ("Ann Lee", "+7-555-0105"),
    ("Ed Lee", "+1-555-0101"),
    ("Ann Lee ", " +1-555-0101"),
    ("🚗" * 100, "5" * 50 + " "),
    ("n" * 101, "5" * 51),
]

EDGE_CASE_TABLES = {
    "raw_sales": [
        *make_staged_records(SAMPLE_SALES),
        *(
            _make_sale_record(100 + n, auto=text)
            for n, text in enumerate(_EDGE_CASE_TEXTS)
        ),
        *(
            _make_sale_record(200 + n, discount=discount)
            for n, discount in enumerate(_EDGE_CASE_DISCOUNTS)
        ),
        *(
            _make_sale_record(300 + n, person_name=name, phone=phone)
            for n, (name, phone) in enumerate(_EDGE_CASE_CUSTOMERS)
        ),
        _make_sale_record(-BIG_ID, price="-0.005", sale_date="0001-01-01"),
        _make_sale_record(
            BIG_ID, price=MAX_PRICE, sale_date="9999-12-31", discount="99.9999"
        ),
        _make_sale_record(400, price=None, sale_date=None, gasoline_consumption=None),
        _make_sale_record(401, price=None, sale_date=None, gasoline_consumption=None),
        _make_sale_record(
            402, price="0", gasoline_consumption="0", loaded_at="2019-12-31T23:59:59"
        ),
        _make_sale_record(
            403, price="0", gasoline_consumption=None, loaded_at="2022-03-09"
        ),
        _make_sale_record(404, auto="Orbis Nova, red", brand_origin=None),
        _make_sale_record(405, auto="Duo One, red", brand_origin=None),
        _make_sale_record(406, auto="Duo One, red", brand_origin="Spain", price=None),
        _make_sale_record(407, auto="Duo Two, red", brand_origin="Spain"),
        _make_sale_record(408, auto="Far Away, red", brand_origin="o" * 51),
        _make_sale_record(409, auto="Bare Land, red", brand_origin=""),
    ],
    "csv_lines": make_line_records(
        {
            "first.csv": SAMPLE_SALES,
            "only_header.csv": [],
            "quoted.csv": [
                '"7","Alto ""N"", red","7.5","1.00005","2024-02-29","null","",-0.00005,NULL',
                '8,"Alto Nova, red",null,5,2022-05-05, Ann ,,null,',
                f'9,"{"long, " * 2000}",null,null,null,null,null,null,null',
            ],
            "corrections.csv": [
                SAMPLE_SALES[0].replace("8100.00", "null"),
                SAMPLE_SALES[1],
            ],
            "id_twice.csv": [
                "10,a,1,1,2022-01-01,b,c,0,d",
                "10,a,1,2,2022-01-01,b,c,0,d",
            ],
            "broken.csv": [
                "11,a,1,oops,2022-01-01,b,c,0,d",
                "11,a,1,1,2022-01-01,b,c,0,d",
                '12,"open',
                '13,in"side,1,1,2022-01-01,b,c,0,d',
                '14,"closed"late,1,1,2022-01-01,b,c,0,d',
                "15,a,1,1,2023-02-29,b,c,0,d",
                "16,a,,1,2022-01-01,b,c,0,d",
                "17,a,1,100000000000000,2022-01-01,b,c,0,d",
                "18,a,1,1,2022-01-01,b,c,0,d,",
                "null,a,1,1,2022-01-01,b,c,0,d",
                "",
                HEADER,
            ],
        }
    ),
    "shop_colors": [
        (1, " red"),
        (2, " red"),
        (4, "red"),
        (5, None),
        (6, ""),
        (7, "c" * 31),
    ],
    "shop_customers": [
        (1, "Ann Lee", "+1-555-0101"),
        (3, "Ann Lee", "+1-555-0101"),
        (4, None, None),
        (5, None, None),
        (6, "Bo Kim", "0049 555"),
        (7, "Cy Roy", "+1"),
        (8, "Di Fox", "+12345"),
        *((10 + n, *customer) for n, customer in enumerate(_EDGE_CASE_CUSTOMERS)),
    ],
    "snow_countries": [(1, "Germany"), (2, "Germany"), (3, None), (5, "c" * 51)],
    "snow_brands": [
        (1, "Alto", 1),
        (2, "Alto", 2),
        (3, None, 3),
        (4, "Lost", 6),
        (5, "Nil", None),
    ],
    "snow_models": [
        (1, "Nova", 2, "7.5"),
        (2, "Nova", 1, "7.5"),
        (3, "Nova", 1, "7.5"),
        (4, "Nova", 1, None),
        (5, "Nova", 1, None),
        (6, None, 3, "0"),
        (7, "Stray", 4, "5"),
        (8, "Model Z", 6, None),
        (9, "Free", None, "5"),
        (10, "Zero", 5, "5"),
    ],
    "snow_sales": [
        (1, 1, 1, 1, "0.0049", "2022-01-01", "0.99"),
        (2, 3, 2, 3, "0.0051", "2022-01-31", "1"),
        (3, 5, 5, 4, "-7", "2022-12-31", "-5"),
        (4, 6, 6, 5, None, "2022-06-01", "0"),
        (5, 7, 1, 6, MAX_PRICE, None, "99.99"),
        (6, 7, 8, 6, "1", "2023-01-01", "100"),
        (7, 8, None, None, "2", "2021-12-31", None),
        (8, 11, 1, 19, "3", "2022-02-02", "0"),
        (9, None, 1, 7, "4", "2022-02-02", "0"),
        (10, 9, 1, 1, "5", "2022-02-02", "0"),
        (11, 10, 1, 1, "6", None, "0"),
    ],
    "bridge_brands": [
        (1, "Alto Nova", "Germany"),
        (2, "Alto Nova", "Spain"),
        (3, "Solo", None),
        (4, None, "USA"),
        (5, " Lead  Space ", "o" * 51),
    ],
    "bridge_cars": [
        (1, 2, "7.5", "10000"),
        (2, 1, "7.5", "10000"),
        (3, 1, "7.5", "10000"),
        (4, 3, None, MAX_PRICE),
        (5, 4, "1", "15000"),
        (6, 5, "1", "-0.0001"),
        (7, 6, None, "32000"),
        (8, None, None, "1"),
        (9, 3, "2", None),
    ],
    "bridge_sales": [
        (1, 1, 1, "2022-01-01", "10"),
        (1, 1, 1, "2022-01-01", "10"),
        (1, 2, 3, "2022-01-02", None),
        (None, 4, 4, "2022-12-31", "-99999999.99"),
        (None, 4, 4, "2022-12-31", "-99999999.99"),
        (2, 5, 6, "2022-03-03", "0"),
        (3, 6, 19, "2022-04-04", "50"),
        (4, 9, None, "2022-05-05", "0"),
        (5, 10, 1, "2022-06-06", "0"),
        (6, None, 1, None, "0"),
        (7, 1, 1, None, "120"),
    ],
    "bridge_car_colors": [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 6),
        (3, 1),
        (3, None),
        (3, None),
        (4, 5),
        (5, 4),
        (6, 8),
        (10, 1),
        (None, 2),
        (None, None),
    ],
}
