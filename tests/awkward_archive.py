"""A synthetic archive with malformed values, skewed keys, near-duplicate names and cyclic pedigrees."""

import random
from datetime import date, datetime, time, timedelta

LARGE_ID = 9_000_000_000
DAYS = [
    date(2021, 4, 30),
    date(2021, 5, 1),
    date(2023, 12, 31),
    *(date(2024, 12, day) for day in (3, 17, 18, 31)),
]
NAMES = [
    "Tin Hat",
    "Tin Cat",
    "Tin Mat",
    "Tin Hatter",
    "Éclair",
    "Eclair",
    "O'Hara",
    "Ox",
    "Blue Moon",
    "Blue Moons",
]

HEADER_CELLS = {
    "course": ["Quillmere", "Quillmere", " ", "At TARNWICK at the Mere"],
    "race_time": [
        "2024-01-01T14:35:00Z",
        "2024-01-01T14:35:00Z",
        "2024-01-01T14:38",
        "2024-01-01T23:58",
        "TBC",
    ],
    "course_detail": ["\tOld, rail out", ""],
    "title": [
        "Foo Class 4 Bar Class 4 Chase",
        "Mares' Hurdle (Grade II)",
        "The Group  Bumper",
        'Cup\xa0(class h)\xa0(Group 1) "Fillies"',
        "Plate (Listed Race) (C & G)",
        "Dash (premier handicap)",
        "Class 2 Steepl-chase (Listed)",
        "( ))",
    ],
    "class_text": ["(Class 3)", "()", None, None],
    "bands": ["(0-85, 3yo+)", "(2-3yo,4yo, 0-9)", "()", "Open"],
    "distance": ["5f", "5f", "5f", "2m ½f", "1m4f", "1m3¾f", "0f", "m", "TBC"],
    "full_distance": ["(12F10YDS)", "(100yds)", "(0m0f)", "(1m 2f)", "2m"],
    "going": ["Good To Soft", " SOFT ", "Soft", "Slow", "", "Frozen"],
    "obstacles": ["8 Hurdles", "12 fences", None, None],
    "ran_text": ["9 ran", "ran", "nine"],
    "winning_time": [
        "59.99s",
        "1m 12.50s (slow by 1s)",
        "0.0.00s (Fast By 1m\xa02.5s)",
        "0.00s",
        "0s",
        "1m2s",
        "61.s",
    ],
}
LINE_CELLS = {
    "margin": ["", "dht", "dht", " nk ", "hd", "nse", "1¼", "½", "dist", "?", "1.5"],
    "margin_total": ["[4½]", "[1]", "[]", "[?]", None, None, None],
    "cloth": ["3.", ".4.", "x"],
    "horse": [*NAMES, "(IRE)", " Tin  Hat ()"],
    "country": ["(IRE)", "\N{EM SPACE}"],
    "sp": [
        "11/4F",
        "1/8",
        "11/8J",
        "EVS",
        "evensC",
        "2.5/1",
        "50/1",
        "9/2",
        "7/1",
        "5/0",
        "No Odds",
    ],
    "jockey": ['A "B" ( )) C\\x80', ","],
    "trainer": ["  Zoë\xa0 Yard\x80 "],
    "owner_slug": ["2nd-venture", "o'MALLEY--été", "-", ""],
    "age": ["2", " 3\xa0", "11", "x"],
    "stones": ["9", " 09 ", ""],
    "pounds": ["7", "0"],
    "headgear": ["tp1", " "],
    "ofr": ["71", "–"],
    "rpr": ["88", "90", "1234567890", "–"],
    "ts": ["5", "5f"],
    "prize": ["£4,187.20", " £.5", "NaN", ""],
    "colour_sex": ["b g", "f", "b/br\xa0m", "a b c", ""],
    "sire": ["Big (USA)", "Big", "(IRE)", "Big (a) (b)", "Big (open"],
    "dam": ["(Old Dam)", "Dam ()", "'"],
    "dam_country": ["(FR)", ""],
    "damsire": ["(Grey)", "(Damsire Unregistered)"],
    "damsire_id": [3, 70, None],
    "comment_text": ["Led,  kept on,\r\nled", " LED , ran   on ", "Held up,,", "\xa0"],
}
PRICE_CELLS = {
    "selection_name": [*NAMES[2:], "Tin Bat", "TIN HUT (NZ)", "3. Tin Hat", ""],
    "bsp": ["2.675", "1.125", "4", "5", " 3.0 ", "0", "inf", "5f"],
    "ppwap": ["7.", ".5"],
    "morningwap": ["4", "4.004", "0.005"],
    "ipmin": ["1.5", "2"],
    "pptradedvol": ["10.25", "1,204.50"],
}


class Dirt(random.Random):
    def pick(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def cells(self, choices):
        return {name: self.pick(values) for name, values in choices.items()}

    def lopsided_id(self, cardinality):
        """Sample an ID from a skewed distribution in which one hot key accounts for about a third of the rows."""
        return self.pick([LARGE_ID] * (cardinality // 2) + list(range(1, cardinality)))

    def header(self, capture_id):
        day = self.choice(DAYS)
        return self.cells(HEADER_CELLS) | {
            "capture_id": capture_id,
            "race_id": LARGE_ID + self.randrange(200),
            "race_date": day,
            "course_id": self.choice(["255", "255", "7", "8", "9", "404"]),
            "landed_at": datetime.combine(day, time(18))
            + timedelta(days=self.choice([0, 0, 9])),
        }

    def line(self, capture_id, position):
        horse_id = self.lopsided_id(30)
        parent_ids = [(horse_id or 0) % 30 + offset for offset in (3, 3, 3, 7, 7, -9)]
        return self.cells(LINE_CELLS) | {
            "capture_id": capture_id,
            "line_no": 2 * position,
            "pos": self.pick(
                [str(position)] * 12 + ["1", " 02\xa0", "0", "PU", "DSQ", " VOI", ""]
            ),
            "draw": f"\xa0({self.randrange(12)})" if self.random() < 0.98 else "( 3 )",
            "horse_id": horse_id,
            "sire_id": self.pick(parent_ids),
            "dam_id": self.pick([parent_id + 8 for parent_id in parent_ids]),
            **{
                f"{role}_id": self.lopsided_id(14)
                for role in ("jockey", "trainer", "owner")
            },
        }

    def price(self, line_id):
        day = self.choice(DAYS)
        off_time = self.choice(
            [
                "14:35",
                "14:35",
                "14:35",
                "14:33",
                "14:37",
                "14:41",
                "0:01",
                "24:00",
                "14:35:00",
            ]
        )
        return self.cells(PRICE_CELLS) | {
            "line_id": line_id,
            "file_name": self.choice(["uk", "uk", "uk", "ire", "aus", "UK"])
            + f"win{day:%d%m%Y}.csv",
            "landed_at": datetime.combine(day, time(20)),
            "event_dt": self.pick(
                [f" {day.day}-{day.month}-{day.year} {off_time}"] * 9
                + ["31-02-2024 14:35"]
            ),
        }


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = Dirt(seed)
    capture_ids = [LARGE_ID + i * 100_003 for i in range(150)]
    lines = [
        row
        for capture_id in capture_ids
        for position in range(1, 1 + rng.choice([0, 1, 3, 8, 9, 10, 12, 14]))
        for row in [rng.line(capture_id, position)] * rng.choice([1, 1, 1, 1, 3])
    ]
    return {
        "race_headers": [
            rng.header(capture_id) for capture_id in rng.sample(capture_ids, 146)
        ],
        "runner_lines": rng.sample(lines, len(lines)),
        "exchange_prices": [
            rng.price(line_id)
            for line_id in rng.sample(range(LARGE_ID, LARGE_ID + 5000), 900)
        ],
    }
