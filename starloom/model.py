"""Declaration of a star schema.

One :class:`StarModel` names every table, key, attribute default, foreign key
and measure.  Building, key lookups and checks all read the same declaration,
so the defaults used to derive a dimension and to look its keys up cannot drift
apart.  :func:`job_postings_model` declares the job-postings star: one fact,
seven dimensions (one of them a calendar) and one bridge to skills.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

TEXT = "text"
FLAG = "flag"


@dataclass(frozen=True)
class Attribute:
    """A dimension column taken from a source column.

    ``kind`` decides the unknown-member default: ``'Unknown'`` for text, false
    for a flag.  ``label`` optionally adds a text column describing a flag:
    ``(label_column, text_when_true, text_when_false_or_null)``.
    """

    name: str
    source: str
    kind: str = TEXT
    label: tuple[str, str, str] | None = None


@dataclass(frozen=True)
class ConformedDimension:
    """A dimension copied from a master list; its source id stays the key."""

    table: str
    key: str
    source_table: str
    source_key: str
    attributes: tuple[Attribute, ...]


@dataclass(frozen=True)
class DerivedDimension:
    """Distinct defaulted attribute tuples of the fact source, with dense keys.

    Keys run 1..n in ascending order of the attributes (binary text order,
    false before true).  With flag labels it is a junk dimension: only observed
    combinations, never a cross product.
    """

    table: str
    key: str
    attributes: tuple[Attribute, ...]

    @property
    def natural_key(self) -> list[str]:
        return [a.name for a in self.attributes]

    @property
    def columns(self) -> list[str]:
        cols = [self.key]
        for a in self.attributes:
            cols.append(a.name)
            if a.label:
                cols.append(a.label[0])
        return cols


@dataclass(frozen=True)
class CalendarDimension:
    """One row per day from ``start`` to ``end`` plus one unknown-date row."""

    table: str
    prefix: str
    start: dt.date
    end: dt.date
    sentinel: dt.date = dt.date(1900, 1, 1)

    @property
    def key(self) -> str:
        return f"{self.prefix}_key"

    @property
    def date_column(self) -> str:
        return self.prefix


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_key: str


@dataclass(frozen=True)
class FactSpec:
    """The fact table: which source rows, which keys, which measures."""

    table: str
    key: str
    source_table: str
    business_key: str
    timestamp: str
    date_key: str
    passthrough: tuple[tuple[str, str], ...]  # (fact column, source column), not looked up
    measures: tuple[str, ...]
    lookups: tuple[str, ...]  # derived dimension tables whose keys are attached
    identity: tuple[str, ...]  # columns that make two facts the same record
    window_start: dt.datetime
    window_end: dt.datetime  # exclusive unless the load runs with end_mode='midnight'


@dataclass(frozen=True)
class BridgeSpec:
    """Many-to-many link between facts and a conformed dimension."""

    table: str
    key: str
    source_table: str
    source_fact_id: str
    source_member_id: str
    fact_key: str
    member_key: str
    member_table: str


@dataclass(frozen=True)
class StarModel:
    conformed: tuple[ConformedDimension, ...]
    derived: tuple[DerivedDimension, ...]
    calendar: CalendarDimension
    fact: FactSpec
    bridge: BridgeSpec
    text_default: str = "Unknown"
    max_lengths: tuple[tuple[str, str, int], ...] = field(default_factory=tuple)

    def derived_by_table(self, table: str) -> DerivedDimension:
        for d in self.derived:
            if d.table == table:
                return d
        raise KeyError(table)

    @property
    def table_order(self) -> list[str]:
        """Load order: calendar, conformed and derived dimensions, fact, bridge."""
        return (
            [self.calendar.table]
            + [d.table for d in self.conformed]
            + [d.table for d in self.derived]
            + [self.fact.table, self.bridge.table]
        )

    @property
    def primary_keys(self) -> dict[str, str]:
        keys = {self.calendar.table: self.calendar.key}
        keys.update({d.table: d.key for d in self.conformed})
        keys.update({d.table: d.key for d in self.derived})
        keys[self.fact.table] = self.fact.key
        keys[self.bridge.table] = self.bridge.key
        return keys

    @property
    def fact_foreign_keys(self) -> list[ForeignKey]:
        fks = []
        for fact_col, _ in self.fact.passthrough:
            for d in self.conformed:
                if d.key == fact_col:
                    fks.append(ForeignKey(fact_col, d.table, d.key))
        for table in self.fact.lookups:
            d = self.derived_by_table(table)
            fks.append(ForeignKey(d.key, d.table, d.key))
        fks.append(ForeignKey(self.fact.date_key, self.calendar.table, self.calendar.key))
        return fks

    @property
    def bridge_foreign_keys(self) -> list[ForeignKey]:
        b = self.bridge
        return [
            ForeignKey(b.member_key, b.member_table, b.member_key),
            ForeignKey(b.fact_key, self.fact.table, self.fact.key),
        ]

    @property
    def nullable_columns(self) -> dict[str, set[str]]:
        """Columns allowed to hold NULL; every other warehouse column is NOT NULL."""
        return {self.fact.table: set(self.fact.measures)}


# Labels of the three posting flags in the junk dimension:
# (label column, text when the flag is true, text when it is false or NULL).
WORK_FROM_HOME_LABEL = (
    "work_from_home_description", "Work from home mentioned", "Work from home not mentioned")
HEALTH_INSURANCE_LABEL = (
    "health_insurance_description", "Health insurance mentioned", "Health insurance not mentioned")
NO_DEGREE_MENTION_LABEL = (
    "no_degree_mention_description", "No degree mention", "Degree mention or unknown")


def job_postings_model(year: int = 2023) -> StarModel:
    """The job-postings star: postings of one calendar year, skills as a bridge."""
    company = ConformedDimension(
        table="company_dim",
        key="company_key",
        source_table="companies",
        source_key="company_id",
        attributes=(
            Attribute("company_name", "name"),
            Attribute("company_link", "link"),
            Attribute("company_link_google", "link_google"),
            Attribute("company_thumbnail", "thumbnail"),
        ),
    )
    skills = ConformedDimension(
        table="skills_dim",
        key="skill_key",
        source_table="skills",
        source_key="skill_id",
        attributes=(Attribute("skill_name", "skills"), Attribute("skill_type", "type")),
    )
    title = DerivedDimension(
        table="job_title_dim",
        key="job_title_key",
        attributes=(Attribute("job_title", "job_title"), Attribute("job_title_short", "job_title_short")),
    )
    location = DerivedDimension(
        table="location_dim",
        key="location_key",
        attributes=(
            Attribute("job_country", "job_country"),
            Attribute("job_location", "job_location"),
            Attribute("search_location", "search_location"),
        ),
    )
    profile = DerivedDimension(
        table="job_profile_dim",
        key="job_profile_key",
        attributes=(
            Attribute("salary_rate", "salary_rate"),
            Attribute("work_from_home_flag", "job_work_from_home", FLAG, WORK_FROM_HOME_LABEL),
            Attribute("health_insurance_flag", "job_health_insurance", FLAG, HEALTH_INSURANCE_LABEL),
            Attribute("no_degree_mention_flag", "job_no_degree_mention", FLAG, NO_DEGREE_MENTION_LABEL),
            Attribute("job_schedule_type", "job_schedule_type"),
        ),
    )
    via = DerivedDimension(
        table="job_via_dim",
        key="job_via_key",
        attributes=(Attribute("job_via", "job_via"),),
    )
    calendar = CalendarDimension(
        table="posted_date_dim",
        prefix="date_posted",
        start=dt.date(year, 1, 1),
        end=dt.date(year, 12, 31),
    )
    fact = FactSpec(
        table="job_postings_fact",
        key="job_key",
        source_table="job_postings",
        business_key="job_id",
        timestamp="job_posted_date",
        date_key="date_key",
        passthrough=(("job_id", "job_id"), ("company_key", "company_id")),
        measures=("salary_year_avg", "salary_hour_avg"),
        lookups=("job_title_dim", "location_dim", "job_profile_dim", "job_via_dim"),
        identity=(
            "company_key", "job_title_key", "location_key", "job_via_key",
            "job_profile_key", "salary_year_avg", "salary_hour_avg",
        ),
        window_start=dt.datetime(year, 1, 1),
        window_end=dt.datetime(year + 1, 1, 1),
    )
    bridge = BridgeSpec(
        table="skills_job_dim",
        key="skills_job_key",
        source_table="job_skills",
        source_fact_id="job_id",
        source_member_id="skill_id",
        fact_key="job_key",
        member_key="skill_key",
        member_table="skills_dim",
    )
    return StarModel(
        conformed=(company, skills),
        derived=(title, location, profile, via),
        calendar=calendar,
        fact=fact,
        bridge=bridge,
        max_lengths=(("job_title_dim", "job_title_short", 255),),
    )
