"""Generate small exports with edge-case values and skewed foreign keys, where one hot key gets a third of the rows.

All people, addresses and phone numbers here are synthetic, and the malformed values are deliberate.
"""

import random
from datetime import date, timedelta

from hirelake import vocabulary

JUNK_VALUES = [
    None,
    None,
    "",
    "nan",
    "None",
    " ",
    "NA",
    " nan ",
    "tbd",
    'a "quoted", \\ cell\r\nwith\nbreaks\r 🙂',
]
EDGE_CASE_DATES = [
    *(
        "2024-02-30",
        "2024-1-5",
        "2024",
        "2024-03-05T10:00",
        "2024-03-05\n",
        "\t2024-03-05",
        "0000-01-01",
        "45123",
    ),
    *(
        "31/02/2024",
        "13/13/2024",
        "1/2/24",
        "00/01/2024",
        "1/2/0000",
        "٢٠٢٤-٠١-٠٥",
        "0099-12-31",
        "1582-10-10",
    ),
    *(
        "9999-12-31",
        "2022-12-31",
        "2023-01-01",
        "2026-12-31",
        "2027-01-01",
        "2024-01-01",
        "2024-12-31",
        "2025-01-01",
    ),
    *(
        "2025-03-02",
        "2025-03-03",
        "2025-06-30",
        "2025-07-01",
        "2025-07-02",
        "05/05/2024",
    ),
]
EDGE_CASE_NUMBERS = [
    "-3",
    "+4",
    "007",
    " 5 ",
    "2.0",
    "50.96",
    "-7.55",
    "1e3",
    "1,000",
    "9999999999.995",
    "5\n",
    "0",
]
EDGE_CASE_AMOUNTS = [
    *(
        "EUR47,300",
        "£ 47.300",
        "47.3K",
        "52k",
        "47,300.005",
        "1,234.567",
        "1.234.567",
        "pln 900",
        "47.3456789k",
    ),
    *("50-60k", "-100", "k", "99999999999", "9999999999.99", "10000000k", ".500"),
]
FIRST_NAMES = [
    "Alexandrina",
    "Alexandrin",
    "alexandrina ",
    "Aleksandrina",
    "Bo",
    "Žydrūnas",
    "Zydrunas",
    "Олена",
]
LAST_NAMES = [
    "Testerwood",
    "TESTERWOOD",
    "Testerwod",
    "Sampleton",
    "Sampleton-Mock",
    "Li",
    "Mock 𝒳",
]


class _CellGenerator(random.Random):
    def pick(self, *values):
        """Return a random value, occasionally padded, upper-cased or replaced with a null or junk value."""
        value, draw = self.choice(values), self.random()
        if draw < 0.08:
            return self.choice(JUNK_VALUES)
        if value and draw < 0.14:
            return self.choice([value.upper(), f" {value} "])
        return value

    def link(self, prefix: str, count: int):
        """An id from another table: the first a third of the time, and sometimes one that does not exist."""
        return self.pick(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 3)}"
        )

    def day(self, start_date: date = date(2024, 1, 1), span: int = 600):
        day = start_date + timedelta(days=self.randrange(0, span, 9))
        slash_date = self.choice(
            [f"{day:%d/%m/%Y}", f"{day.month}/{day.day}/{day.year}"]
        )
        return self.pick(
            *[day.isoformat()] * 7, slash_date, slash_date, self.choice(EDGE_CASE_DATES)
        )

    def number(self, *typical_values: int):
        return self.pick(*map(str, typical_values * 2), self.choice(EDGE_CASE_NUMBERS))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:3] * (len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_recruiting_exports(generator: _CellGenerator) -> dict[str, list[dict]]:
    stages = (
        *vocabulary.STAGES,
        "phone screen",
        "Coding Challenge",
        "tech assessment",
        "Panel",
        "Coffee Chat",
    )
    sources = (
        "Employee Referral",
        "referral",
        "EE Referral",
        "LinkedIn",
        "LinkedIn Organic",
        "agency",
        "Other",
        "Fair",
    )
    boolean_strings = ("True", "true", "False", "1", "yes")
    jobs = [
        {
            "job_id": f"J{n}",
            "job_title": generator.pick("Analyst", "Developer", "Adviser"),
            "department": generator.pick(
                "Technology", "Technology", "Product", "People", "Special Projects"
            ),
            "location": generator.pick("Vilnius, Lithuania", "Remote - Europe"),
            "requisition_open_date": generator.day(),
            "requisition_close_date": generator.day(),
            "target_fill_date": generator.day(),
            "recruiter_id": generator.pick("R1", "R2"),
            "headcount_approved": generator.number(1, 2, 2_147_483_647, 2_147_483_648),
            "status": generator.pick("open", "open", "filled", "filled", "cancelled"),
            "job_level": generator.pick("ic1", "ic3", "manager", "intern"),
        }
        for n in range(40)
    ]
    candidates = [
        {
            "candidate_id": f"C{n}",
            "first_name": generator.pick(*FIRST_NAMES),
            "last_name": generator.pick(*LAST_NAMES),
            "email": generator.link("inbox@made-up.test", 200),
            "phone": generator.pick(
                f"+000 {generator.randrange(900):05d}",
                f"(000) {generator.randrange(900):05d}",
                "000-1234",
            ),
            "linkedin_url": generator.pick(
                f"profile.test/{generator.randrange(900)}",
                "inbox@made-up.test1",
                *[None] * 8,
            ),
            "created_date": generator.day(),
        }
        for n in range(200)
    ]
    applications = [
        {
            "application_id": f"A{n}",
            "candidate_id": generator.link("C", 200),
            "job_id": generator.link("J", 40),
            "source": generator.pick(*sources),
            "source_subtype": generator.pick(
                "Sponsored Job", "InMail Outreach", "Job Posting"
            ),
            "application_date": generator.day(span=400),
            "current_stage": generator.pick(*stages),
            "current_stage_date": generator.day(),
            "hired": generator.pick(*boolean_strings),
            "rejected": generator.pick(*boolean_strings),
            "withdrawn": generator.pick(*boolean_strings),
        }
        for n in range(400)
    ]
    events = [
        {
            "event_id": f"E{n}-{n % 7}000",
            "application_id": generator.link("A", 300),
            "from_stage": generator.pick(*stages),
            "to_stage": generator.pick(*stages),
            "event_date": generator.day(span=200),
            "event_type": generator.pick(
                "advanced", "advanced", "advanced", "rejected", "withdrawn"
            ),
            "rejection_reason": generator.pick(
                "Skills", "Pay", None, "REASON_NOT_RECORDED"
            ),
            "notes": generator.pick(
                None, "#first", "ends in \\", '""', "long " * (9000 if n == 5 else 2)
            ),
        }
        for n in range(1200)
    ]
    offers = [
        {
            "offer_id": f"O{n}",
            "application_id": generator.link("A", 400),
            "offer_date": generator.day(),
            "offer_amount": generator.pick(
                str(generator.randrange(20_000, 80_000)),
                generator.choice(EDGE_CASE_AMOUNTS),
            ),
            "offer_currency": generator.pick("EUR", "GBP"),
            "equity_offered": generator.pick("True", "False"),
            "offer_status": generator.pick(
                "accepted", "accepted", "declined", "rescinded", "expired", "extended"
            ),
            "accepted_date": generator.day(),
        }
        for n in range(300)
    ]
    return {
        "job_requisitions": jobs,
        "candidates": candidates,
        "applications": applications,
        "stage_events": generator.with_copies(events),
        "offers": offers,
    }


def _generate_workforce_exports(generator: _CellGenerator) -> dict[str, list[dict]]:
    termination_reasons = (
        *vocabulary.VOLUNTARY_REASONS,
        *vocabulary.INVOLUNTARY_REASONS,
        "retirement",
        "unknown",
        None,
    )
    employees = [
        {
            "employee_id": f"P{n}",
            "first_name": generator.pick(*FIRST_NAMES),
            "last_name": generator.pick(*LAST_NAMES),
            "email": generator.pick(f"p{n}@made-up.test"),
            "department": generator.pick(
                "Engineering",
                "Engineering",
                "Product",
                "Growth",
                "HR",
                "Technology",
                "Labs",
            ),
            "job_title": generator.pick("Analyst", "Developer", "Adviser"),
            "job_level": generator.pick("ic1", "ic3", "manager"),
            "employment_type": generator.pick("full_time", "full_time", "contractor"),
            "hire_date": generator.day(),
            "start_date": generator.day(date(2023, 3, 31), 900),
            "manager_id": generator.link("P", n + 8) if n else None,
            "location_city": generator.pick(
                "Vilnius",
                "Berlin",
                "Oslo",
                "Remote",
                "remote - europe",
                "Remote-Europe",
            ),
            "location_country": generator.pick("Lithuania", "Germany", None),
            "salary_amount": generator.number(
                2000, 3000, 9999, 10_000, 14_999, 15_000, 40_000, 65_000
            ),
            "salary_currency": generator.pick("EUR"),
            "salary_type": generator.pick("annual", "annual", "monthly"),
            "gender": generator.pick("f", "m", "x"),
            "status": generator.pick(
                "active", "active", "terminated", "terminated", "on_notice"
            ),
            "termination_date": generator.choice(
                [None, generator.day(), generator.day()]
            ),
            "termination_reason": generator.pick(*termination_reasons),
            "ats_candidate_id": generator.choice(
                [None, generator.link("C", 200), generator.link("C", 200)]
            ),
            "quota_carrying": generator.pick("True", "False"),
            "ramp_target_days": generator.pick("60.0", None),
            "ramp_actual_days": generator.pick("75.0", None),
            "manager_change_date": generator.pick("2024-05-01", None),
        }
        for n in range(180)
    ]
    for employee_index, manager_id in (
        (20, "P21"),
        (21, "P22"),
        (22, "P20"),
        (30, "P30"),
    ):
        employees[employee_index]["manager_id"] = manager_id
    reviews = [
        {
            "review_id": f"V{n}",
            "employee_id": generator.link("P", 180),
            "rating": generator.number(1, 2, 3, 4, 5),
            "reviewer_id": generator.link("P", 180),
            "submitted_date": generator.day(),
        }
        for n in range(300)
    ]
    compensation_changes = [
        {
            "change_id": f"G{n}",
            "employee_id": generator.link("P", 180),
            "change_date": generator.day(),
            "old_salary": generator.number(30_000, 41_000, 2500),
            "new_salary": generator.number(33_000, 45_000, 52_000),
        }
        for n in range(300)
    ]
    headcount_plan = [
        {
            "plan_id": f"L{n}",
            "department": generator.pick(
                "Engineering & Product",
                "Engineering & Product",
                "HR & Legal",
                "Finance",
                "Labs",
            ),
            "quarter": generator.pick(
                "Q2_2024",
                "Q2_2024",
                "Q1_2025",
                "Q3_2025",
                "Q4_2025",
                "Q4_1999",
                "Q1_2031",
                "Q5_2024",
            ),
            "headcount_approved": generator.number(16, 80, 101),
            "headcount_actual": generator.number(15, 80, 93),
        }
        for n in range(60)
    ]
    return {
        "employees": employees,
        "performance_reviews": generator.with_copies(reviews),
        "compensation_changes": generator.with_copies(compensation_changes),
        "headcount_plan": headcount_plan,
    }


def generate_edge_case_exports(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine exports. The output is deterministic for a given seed."""
    generator = _CellGenerator(seed)
    return _generate_recruiting_exports(generator) | _generate_workforce_exports(
        generator
    )
