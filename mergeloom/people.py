"""The person-profile configuration: feed names, signal flags and job-category keywords."""

from __future__ import annotations

SOURCE_1 = "source_1"
SOURCE_2 = "source_2"
SOURCE_3 = "source_3"

COMPUTATION_METHOD = "v1: headline_keywords + experience_date_math"

#: Feed 1's seven boolean flags, in order, and their names in the shared schema.
SIGNALS = [
    ("computed_likelyToExplore", "likely_to_explore"),
    ("computed_recentlyLeftCompany", "recently_left_company"),
    ("computed_potentialToLeave", "potential_to_leave"),
    ("computed_priorBackedFounder", "prior_backed_founder"),
    ("computed_unicornEarlyEngineer", "unicorn_early_engineer"),
    ("computed_bigTechAlumPrivate", "big_tech_alum_private"),
    ("computed_bigTechAlumPublic", "big_tech_alum_public"),
]

#: Job categories in priority order with their keywords; a keyword matches as a substring of the
#: lower-cased headline or title. The trailing spaces in "hr " and "vp " are part of the keyword.
CATEGORY_RULES = [
    ("Software Engineering", ["software", "engineer", "developer", "swe", "backend", "frontend", "full stack", "fullstack"]),
    ("Data Science", ["data scien", "machine learning", "ml engineer", "data analyst", "analytics"]),
    ("Product Management", ["product manag", "product lead", "product owner"]),
    ("Design", ["design", "ux", "ui", "creative"]),
    ("Sales", ["sales", "account exec", "business develop", "bdr"]),
    ("Marketing", ["marketing", "growth", "brand", "content"]),
    ("Finance", ["finance", "accounting", "fp&a", "controller"]),
    ("Human Resources", ["hr ", "human resources", "recruiter", "talent", "people ops"]),
    ("Operations", ["operations", "ops manager", "logistics", "supply chain"]),
    ("Executive", ["ceo", "cto", "cfo", "coo", "founder", "co-founder", "vp ", "vice president", "director", "head of"]),
]
OTHER_CATEGORY = "Other"
KNOWN_CATEGORIES = [name for name, _ in CATEGORY_RULES] + [OTHER_CATEGORY]
