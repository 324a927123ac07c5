"""Domain constants: hiring stages, job levels, termination reasons and the default lookup tables."""

# Hiring stages in process order; a stage's index is its stage order.
STAGES = (
    "Applied",
    "Resume Screen",
    "Recruiter Screen",
    "Hiring Manager Screen",
    "Technical Assessment",
    "Technical Interview",
    "Final Panel Interview",
    "Reference Check",
    "Offer",
    "Offer Accepted",
    "Hired",
)
ASSESSMENT_STAGE = "Technical Assessment"

# SLA in days for each stage. Stages in WORKING_DAY_STAGES count business days (Monday to Friday) only.
STAGE_SLA_DAYS = {
    "Applied": 0,
    "Resume Screen": 5,
    "Recruiter Screen": 7,
    "Hiring Manager Screen": 7,
    "Technical Assessment": 14,
    "Technical Interview": 7,
    "Final Panel Interview": 7,
    "Reference Check": 5,
    "Offer": 2,
    "Offer Accepted": 3,
}
WORKING_DAY_STAGES = ("Resume Screen",)

# Job levels from junior to senior.
JOB_LEVELS = ("ic1", "ic2", "ic3", "manager", "senior_manager", "director", "vp")

# Voluntary and involuntary termination reasons. Retirement and end of contract count as neither.
VOLUNTARY_REASONS = ("voluntary_resignation",)
INVOLUNTARY_REASONS = ("involuntary_performance", "involuntary_restructuring")
EXIT_REASONS = (
    *VOLUNTARY_REASONS,
    *INVOLUNTARY_REASONS,
    "end_of_contract",
    "retirement",
)

# Allowed values for the other categorical columns in the exports, normalized (trimmed and lowercased).
EMPLOYMENT_TYPES = ("full_time", "contractor", "part_time")
JOB_STATUSES = ("open", "filled", "cancelled", "on_hold")
EVENT_TYPES = ("advanced", "rejected", "withdrawn")
OFFER_STATUSES = ("extended", "accepted", "declined", "rescinded", "expired")
DECLINE_REASONS = (
    "compensation",
    "competing_offer",
    "location",
    "role_fit",
    "personal_reasons",
    "no_response",
)
EMPLOYEE_STATUSES = ("active", "terminated", "on_leave", "on_notice")
SALARY_TYPES = ("annual", "monthly")
CURRENCIES = ("eur", "gbp", "usd", "pln")
GENDERS = ("m", "f", "non_binary", "prefer_not_to_say")
PAY_CHANGE_REASONS = ("promotion", "merit_increase", "market_adjustment", "role_change")

# Normalized HRIS city values that indicate a remote employee.
REMOTE_CITIES = ("remote", "remote - europe", "remote-europe")

REFERRAL_SOURCE = "Employee Referral"

# Placeholders written during cleaning for missing or unknown values.
OTHER_SOURCE = "Other"
UNKNOWN_EXIT_REASON = "unknown"
UNKNOWN_LOCATION = "LOCATION_UNKNOWN"
UNRECORDED_REJECTION_REASON = "REASON_NOT_RECORDED"

# Department name mapping: (canonical ATS name, HRIS name, finance plan name).
DEPARTMENTS = (
    ("Commercial", "Growth", "Sales & Marketing"),
    ("Data and Analytics", "Analytics", "Analytics"),
    ("Finance", "Finance", "Finance"),
    ("Legal and Compliance", "Legal", "HR & Legal"),
    ("Operations", "Operations", "Operations"),
    ("People", "HR", "HR & Legal"),
    ("Product", "Product", "Engineering & Product"),
    ("Technology", "Engineering", "Engineering & Product"),
)

# Recruiting source -> (category, aliases entered by recruiters).
SOURCES = {
    "Direct Application": (
        "Organic",
        ("direct", "careers page", "company website", "careers site"),
    ),
    "Employee Referral": (
        "Referral",
        ("referral", "internal referral", "ee referral", "employee ref"),
    ),
    "GitHub Sourcing": ("Outbound", ("github",)),
    "Glassdoor": ("Organic", ("glassdoor.com",)),
    "Indeed": ("Organic", ("indeed.com",)),
    "LinkedIn Organic": (
        "Organic",
        ("linkedin", "linked in", "li", "linkedin jobs", "linkedin.com"),
    ),
    "LinkedIn Paid": (
        "Paid",
        ("linkedin sponsored", "linkedin ads", "linkedin paid job"),
    ),
    "LinkedIn Recruiter": (
        "Outbound",
        ("li recruiter", "linkedin inmail", "linkedin inmails"),
    ),
    "Other": ("Other", ()),
    "Recruitment Agency": ("Outbound", ("agency", "external recruiter", "headhunter")),
    "University Partnership": ("Outbound", ()),
}

# Canonical hiring stage -> aliases.
STAGE_ALIASES = {
    "Resume Screen": ("cv review", "resume review", "cv screen", "resume_screen"),
    "Recruiter Screen": (
        "phone screen",
        "phone_screen",
        "phone interview",
        "recruiter call",
        "recruiter_screen",
    ),
    "Hiring Manager Screen": (
        "hm screen",
        "hm call",
        "hiring_manager_screen",
        "manager screen",
    ),
    "Technical Assessment": (
        "tech assessment",
        "technical_assessment",
        "take home task",
        "coding challenge",
    ),
    "Technical Interview": ("tech interview", "technical_interview", "live coding"),
    "Final Panel Interview": (
        "panel",
        "final panel",
        "final interview",
        "final_panel_interview",
    ),
    "Reference Check": ("refs", "reference_check", "references"),
}

# Office city -> country.
CITY_COUNTRIES = {
    "Amsterdam": "Netherlands",
    "Berlin": "Germany",
    "Kaunas": "Lithuania",
    "Krakow": "Poland",
    "Kyiv": "Ukraine",
    "London": "United Kingdom",
    "Riga": "Latvia",
    "Tallinn": "Estonia",
    "Vilnius": "Lithuania",
    "Warsaw": "Poland",
}
