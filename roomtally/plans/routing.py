"""Who receives which report: the delivery plan as tables, nothing is sent.

A report listing (``report_files``: path, length, modification time) becomes a
manifest of room and organisation-wide reports.  Room reports are matched to their
room's active organizers (an equi-join on the cleaned room name); the
organisation-wide report goes to the core recipient list.  In a test run every
room report goes to the test list instead.

A recipient list (core or test) goes to every report routed to it.  Decisions that
depend on data (an empty test list) are scalar subqueries inside the plan, never
driver branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.joins import broadcast_if_small
from roomtally.operators.ordering import global_position
from roomtally.sources.reports import manifest
from roomtally.sources.roster import organizers
from roomtally.sources.storage import run_dir, write_and_read
from roomtally.sources.tables import load_table

CORE_LIST = "core"
TEST_LIST = "test"


def recipient_list(recipients: DataFrame, kind: str) -> DataFrame:
    """Active recipients of one list (``core`` or ``test``)."""
    return recipients.where((F.col("list_kind") == kind) & F.col("is_active")).select(
        F.col("list_kind").alias("audience"), "email", "name"
    )


def _is_empty(df: DataFrame) -> Column:
    """True when ``df`` has no rows, as a scalar subquery evaluated inside the plan."""
    return df.select(F.count(F.lit(1))).scalar() == 0


def room_report_files(report_files: DataFrame) -> DataFrame:
    """Room reports of a listing: '.xlsx', no lock file, not the organisation-wide report."""
    return manifest(report_files).where(~F.col("is_admin")).select("path", "room", "cadence")


def admin_report_files(report_files: DataFrame) -> DataFrame:
    return manifest(report_files).where(F.col("is_admin")).select("path", "room", "cadence")


def first_rooms(reports: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` reports by room (then path), numbered; ``n = 0`` keeps all."""
    order = [F.col("room"), F.col("path")]
    return global_position(reports.orderBy(*order).limit(n) if n else reports, order)


def organizer_routing(reports: DataFrame, users: DataFrame, comma_only: bool = False) -> DataFrame:
    """Each report with every matching active organizer roster row; a report without one
    keeps one row with a null e-mail.  Repeated roster rows repeat."""
    orgs = organizers(users, active_only=True, comma_only=comma_only).select(
        F.col("room").alias("_room"), "email"
    )
    return reports.join(orgs, reports["room"] == orgs["_room"], "left").drop("_room")


# Parts that reports are dealt into when each of them goes to a whole list.
REPORT_PARTS = 64


def attach_list(reports: DataFrame, audience: DataFrame) -> DataFrame:
    """Each report once per address of ``audience`` (a list of ``email`` rows).

    Reports are dealt into parts and the list is repeated for each part, so the join spreads over
    the cluster however long the list is; Spark broadcasts a short one by itself.
    """
    dealt = reports.withColumn("_part", F.pmod(F.xxhash64(*reports.columns), F.lit(REPORT_PARTS)).cast("int"))
    parts = F.sequence(F.lit(0), F.lit(REPORT_PARTS - 1))
    repeated = audience.select("email", F.explode(parts).alias("_part"))
    return dealt.join(repeated, "_part").select(*reports.columns, "email")


def list_routing(reports: DataFrame, recipients: DataFrame, kind: str) -> DataFrame:
    """Each report with every active recipient of list ``kind``."""
    return attach_list(reports, recipient_list(recipients, kind))


def test_override(reports: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Room reports routed to the test list, or to their organizers when the test list is empty."""
    tests = recipient_list(recipients, TEST_LIST)
    to_tests = list_routing(reports, recipients, TEST_LIST)
    to_orgs = organizer_routing(reports, users).where(_is_empty(tests))
    return to_tests.unionByName(to_orgs)


def restricted_core(recipients: DataFrame) -> DataFrame:
    """Active core recipients, limited to addresses also on the active test list unless that
    list is empty."""
    core = recipient_list(recipients, CORE_LIST)
    tests = recipient_list(recipients, TEST_LIST).select("email").distinct()
    on_tests = core.join(broadcast_if_small(tests), "email", "left_semi")
    everyone = core.where(_is_empty(tests))
    return on_tests.unionByName(everyone).select("email", "name")


def delivery_plan(
    report_files: DataFrame,
    users: DataFrame,
    recipients: DataFrame,
    test_mode: bool = False,
    room_limit: int = 0,
) -> DataFrame:
    """One row per report and recipient: room reports to organizers (or the test list in a
    test run), the organisation-wide report to the core list (restricted in a test run).

    A test run without a test list plans no real address: each room report has a null e-mail.
    """
    rooms = room_report_files(report_files)
    if room_limit:
        rooms = first_rooms(rooms, room_limit).drop("position")
    if test_mode:
        no_tests = _is_empty(recipient_list(recipients, TEST_LIST))
        nobody = rooms.where(no_tests).withColumn("email", F.lit(None).cast("string"))
        room_rows = list_routing(rooms, recipients, TEST_LIST).unionByName(nobody)
        admin_rows = attach_list(admin_report_files(report_files), restricted_core(recipients)).where(~no_tests)
    else:
        room_rows = organizer_routing(rooms, users)
        admin_rows = list_routing(admin_report_files(report_files), recipients, CORE_LIST)
    return room_rows.withColumn("is_admin", F.lit(False)).unionByName(
        admin_rows.withColumn("is_admin", F.lit(True))
    ).select("path", "room", "cadence", "email", "is_admin")


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files kept by name with file name, stem, room and cadence."""
    return manifest(load_table(spark, data_dir, "report_files")).select(
        "path", "file_name", "stem", "room", "cadence"
    )


def limit_rooms(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """The first ``n`` room reports by room name (0 keeps all), numbered."""
    reports = room_report_files(load_table(spark, data_dir, "report_files"))
    return first_rooms(reports, n).select("path", "room", "position")


def room_report_routing(spark: SparkSession, data_dir: str, comma_only: bool = False) -> DataFrame:
    """Room reports matched with their room's active organizers; unmatched reports kept."""
    reports = room_report_files(load_table(spark, data_dir, "report_files"))
    routed = organizer_routing(reports, load_table(spark, data_dir, "users"), comma_only)
    return routed.select("path", "room", "cadence", "email")


def admin_report_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation-wide reports paired with every active core recipient."""
    reports = admin_report_files(load_table(spark, data_dir, "report_files"))
    routed = list_routing(reports, load_table(spark, data_dir, "recipients"), CORE_LIST)
    return routed.select("path", "cadence", "email")


def test_recipient_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-run routing of room reports: every report to each active test address."""
    reports = room_report_files(load_table(spark, data_dir, "report_files"))
    routed = test_override(reports, load_table(spark, data_dir, "users"), load_table(spark, data_dir, "recipients"))
    return routed.select("path", "room", "cadence", "email")


def restrict_core_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core recipients kept in a test run."""
    return restricted_core(load_table(spark, data_dir, "recipients"))


def skipped_organizers(
    report_files: DataFrame, users: DataFrame, recipients: DataFrame, room_limit: int = 0
) -> DataFrame:
    """Organizers of processed rooms (first ``room_limit`` room reports) who are not on the
    test list and so are not notified in a test run.  Rooms match organizations with only
    the comma replaced, as the notifier logs them."""
    reports = room_report_files(report_files)
    if room_limit:
        reports = first_rooms(reports, room_limit)
    rooms = reports.select("room").distinct()
    orgs = organizers(users, active_only=True, comma_only=True).select("room", "email")
    tests = recipients.where(F.col("list_kind") == TEST_LIST).select("email").distinct()
    processed = orgs.join(rooms, "room", "left_semi")
    return processed.join(broadcast_if_small(tests), "email", "left_anti").select("room", "email").distinct()


def skipped_recipients(spark: SparkSession, data_dir: str, room_limit: int = 0) -> DataFrame:
    """Organizers of processed rooms who will not be notified in a test run."""
    return skipped_organizers(
        load_table(spark, data_dir, "report_files"),
        load_table(spark, data_dir, "users"),
        load_table(spark, data_dir, "recipients"),
        room_limit,
    )


def report_delivery_plan(
    spark: SparkSession, data_dir: str, test_mode: bool = False, room_limit: int = 0
) -> DataFrame:
    """The delivery plan of a report listing, written to a fresh run folder and read back."""
    plan = delivery_plan(
        load_table(spark, data_dir, "report_files"),
        load_table(spark, data_dir, "users"),
        load_table(spark, data_dir, "recipients"),
        test_mode,
        room_limit,
    )
    return write_and_read(plan, run_dir(spark, "delivery_plan"))


# Message and subject of a notice by cadence; the wording is the sender's choice.
DEFAULT_MESSAGES = {
    "weekly": ("A new report is ready.", "Weekly report"),
    "monthly": ("A new report is ready.", "Monthly report"),
}
LINK_BASE = "https://reports.example.org/d/"


def render_notices(
    plan: DataFrame,
    links: DataFrame,
    messages: dict[str, tuple[str, str]] = DEFAULT_MESSAGES,
    link_base: str = LINK_BASE,
    send: bool = True,
) -> DataFrame:
    """Subject, link and HTML body of each planned delivery with an e-mail.

    ``links`` has the id of each stored report.  A report that was never stored has no link and
    no body, and nobody is notified of it; nor is anybody when the message is empty or ``send``
    is off.  Each notice names the address it goes to.
    """

    def by_cadence(part: int):
        return F.when(F.col("cadence") == "monthly", messages["monthly"][part]).otherwise(messages["weekly"][part])

    message, subject = by_cadence(0), by_cadence(1)
    rows = plan.where(F.col("email").isNotNull()).join(links.select("path", "file_id"), "path", "left")
    rows = rows.withColumn("link", F.concat(F.lit(link_base), F.col("file_id").cast("string")))
    text = F.replace(message, F.lit("\n"), F.lit("<br>"))
    return rows.select(
        "path",
        "email",
        (F.lit(send) & (message != "") & F.col("link").isNotNull()).alias("notify"),
        F.when(F.col("is_admin"), subject).otherwise(F.concat(subject, F.lit(" — "), "room")).alias("subject"),
        "link",
        F.format_string('%s <a href="%s">%s</a> (%s)', text, F.col("link"), F.col("link"), F.col("email")).alias("_body"),
    ).withColumn("body", F.when(F.col("link").isNotNull(), F.col("_body"))).drop("_body")


def notice_messages(
    spark: SparkSession,
    data_dir: str,
    test_mode: bool = False,
    messages: dict[str, tuple[str, str]] = DEFAULT_MESSAGES,
    link_base: str = LINK_BASE,
    send: bool = True,
) -> DataFrame:
    """The notice for each planned delivery of the report listing."""
    listing, users, recipients, links = (
        load_table(spark, data_dir, t) for t in ("report_files", "users", "recipients", "report_links")
    )
    return render_notices(delivery_plan(listing, users, recipients, test_mode), links, messages, link_base, send)


# DuckDB statements of what these queries return; the tests compare against them.
MANIFEST_CTE = r"""
names AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM report_files),
kept AS (
    SELECT path, file_name, substr(file_name, 1, length(file_name) - 5) AS stem FROM names
    WHERE ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~')
),
manifest AS (
    SELECT path, file_name, stem,
           CASE WHEN strpos(stem, ' Request Summary ') > 0
                THEN substr(stem, 1, strpos(stem, ' Request Summary ') - 1) ELSE stem END AS room,
           CASE WHEN ends_with(lower(stem), '-m') THEN 'monthly' ELSE 'weekly' END AS cadence,
           starts_with(file_name, 'Orgwide Summary ') AS is_admin
    FROM kept
),
orgs AS (
    SELECT translate(organization, '/'',', '---') AS room, email FROM users WHERE role = 'organizer' AND is_active
),
tests AS (SELECT email FROM recipients WHERE list_kind = 'test' AND is_active),
core AS (SELECT email, name FROM recipients WHERE list_kind = 'core' AND is_active)"""

REPORT_MANIFEST_SQL = "WITH " + MANIFEST_CTE.strip() + "\nSELECT path, file_name, stem, room, cadence FROM manifest"

LIMIT_ROOMS_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT path, room, CAST(row_number() OVER (ORDER BY room, path) AS INTEGER) AS position
FROM manifest WHERE NOT is_admin"""

ROOM_REPORT_ROUTING_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT m.path, m.room, m.cadence, o.email FROM manifest m LEFT JOIN orgs o ON o.room = m.room WHERE NOT m.is_admin"""

ADMIN_REPORT_ROUTING_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT m.path, m.cadence, c.email FROM manifest m, core c WHERE m.is_admin"""

TEST_RECIPIENT_OVERRIDE_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT m.path, m.room, m.cadence, t.email FROM manifest m, tests t WHERE NOT m.is_admin
UNION ALL
SELECT m.path, m.room, m.cadence, o.email FROM manifest m LEFT JOIN orgs o ON o.room = m.room
WHERE NOT m.is_admin AND (SELECT count(*) FROM tests) = 0"""

RESTRICT_CORE_RECIPIENTS_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT email, name FROM core
WHERE email IN (SELECT email FROM tests) OR (SELECT count(*) FROM tests) = 0"""

SKIPPED_RECIPIENTS_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT DISTINCT m.room, u.email
FROM manifest m JOIN users u ON replace(u.organization, ',', '-') = m.room
WHERE NOT m.is_admin AND u.role = 'organizer' AND u.is_active
  AND u.email NOT IN (SELECT email FROM recipients WHERE list_kind = 'test')"""

REPORT_DELIVERY_PLAN_SQL = "WITH " + MANIFEST_CTE.strip() + """
SELECT m.path, m.room, m.cadence, o.email, FALSE AS is_admin
FROM manifest m LEFT JOIN orgs o ON o.room = m.room WHERE NOT m.is_admin
UNION ALL
SELECT m.path, m.room, m.cadence, c.email, TRUE FROM manifest m, core c WHERE m.is_admin"""
