"""What payment records say about the months ahead and the months without a record.

Loan exports hold a row for each installment that was paid and none for a missed one.
Both loan reports therefore build the calendar of every loan from its due dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import strip_edges
from eventflow.plans.bank import MEDICAL, PERSONAL
from eventflow.sources.tables import read_table


def paid_late() -> Column:
    return F.col("payment_date") > F.col("due_date")


def loan_payment_calendar(loans: DataFrame) -> DataFrame:
    """On-time, late or missed for every month of each year in which a loan has a due date.

    Twelve-bit month sets hold a loan's year, so its rows are never gathered or ordered.
    """
    bit = F.expr("shiftleft(1, month(due_date))")
    years = loans.where(F.col("due_date").isNotNull()).groupBy("customer_id", "loan_id", F.year("due_date").alias("year")).agg(
        F.bit_or(bit).alias("due"), F.bit_or(F.when(paid_late(), bit).otherwise(0)).alias("late"))

    def has(months: str) -> Column:
        return F.expr(f"getbit({months}, month)") == 1

    status = F.when(~has("due"), "missed").when(has("late"), "late").otherwise("on_time")
    return (years.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .select("customer_id", "loan_id", F.make_date("year", "month", F.lit(1)).alias("due_month"), status.alias("status"))
            .withColumnRenamed("due_month", "month"))


def loan_export_audit(loans: DataFrame) -> DataFrame:
    """Breaches of the written loan rules, one row per loan, month and kind of breach.

    Personal installments must not be late, amounts must not fall below the largest on
    the loan, and a medical loan must have a row in every month of its years.
    """
    loan = ["customer_id", "loan_id", "kind"]
    rows = loans.withColumn("kind", strip_edges("loan_type")).where(
        F.col("kind").isin(MEDICAL, PERSONAL) & F.col("due_date").isNotNull())
    months = rows.groupBy(*loan, F.trunc("due_date", "month").alias("month")).agg(
        F.max(F.coalesce(paid_late(), F.lit(False))).alias("late"), F.min("amount").alias("least"), F.max("amount").alias("most"))
    whole = months.groupBy(*loan).agg(F.collect_list(F.struct("month", "late", "least")).alias("months"),
                                      F.max("most").alias("most"))

    def found(months: Column, breach: str) -> Column:
        return F.transform(months, lambda m: F.struct(m.alias("month"), F.lit(breach).alias("breach")))

    def where(rule) -> Column:
        return F.transform(F.filter("months", rule), lambda m: m["month"])

    years = F.array_distinct(F.transform("months", lambda m: F.trunc(m["month"], "year")))
    every = F.flatten(F.transform(years, lambda y: F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months(y, i))))
    breaches = F.concat(
        found(where(lambda m: m["late"] & (F.col("kind") == PERSONAL)), "late"),
        found(where(lambda m: m["least"] < F.col("most")), "short"),
        found(F.when(F.col("kind") == MEDICAL, F.array_except(every, F.transform("months", lambda m: m["month"])))
              .otherwise(F.array().cast("array<date>")), "missing"))
    return whole.select(*loan, F.inline(breaches))


def short_payment_forecast(cards: DataFrame) -> DataFrame:
    """How likely each card customer was to fall short on the latest statement, judged by the earlier ones.

    A statement is short if less than 70 % of the amount spent was cleared. A customer's
    share of short statements says little after few of them, so it is drawn towards the
    share of all customers. How strongly follows from the histories: the less customers
    differ from each other beyond chance, the more the common share counts (a
    beta-binomial model fitted by moments). The latest statement enters no risk.
    """
    short = (10 * F.col("payment_cleared") < 7 * F.col("spent")).cast("long")
    days = cards.where(F.col("payment_date").isNotNull()).groupBy("customer_id", "payment_date").agg(
        F.count("*").alias("n"), F.sum(short).alias("short"))
    history = (days.groupBy("customer_id").agg(
        F.max("payment_date").alias("latest"), F.max_by("short", "payment_date").alias("last_short"),
        (F.sum("n") - F.max_by("n", "payment_date")).alias("n"),
        (F.sum("short") - F.max_by("short", "payment_date")).alias("short")).where("n > 0"))
    total = history.agg(
        F.count("*").alias("customers"), F.sum("n").alias("n"), F.sum("short").alias("short"),
        F.sum(F.col("short") * F.col("short") / F.col("n")).alias("between"),
        F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    common, weight = common_share(*total) if total.n else (0.0, 1.0)
    return history.select("customer_id", F.col("latest").alias("payment_date"), (F.col("last_short") > 0).alias("short"),
                          ((F.col("short") + weight * common) / (F.col("n") + weight)).alias("risk"))


def common_share(customers: int, n: int, short: int, between: float, squares: int) -> tuple[float, float]:
    """Share of short statements over all customers, and how many statements of a customer it weighs as much as.

    ``between`` is the sum of short * short / n over customers, ``squares`` that of n * n.
    """
    share = short / n
    if customers < 2 or n == customers:
        return share, 1.0  # nobody has two statements to compare
    within = (short - between) / (n - customers)
    apart = (between - short * share) / (customers - 1)
    size = (n - squares / n) / (customers - 1)
    spread = apart + (size - 1) * within
    alike = min(max((apart - within) / spread if spread > 0 else 0.0, 1e-6), 1 - 1e-6)
    return share, (1 - alike) / alike


def loan_payment_calendar_query(spark: SparkSession, folder: str) -> DataFrame:
    return loan_payment_calendar(read_table(spark, folder, "loan_payments"))


def loan_export_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return loan_export_audit(read_table(spark, folder, "loan_payments"))


def short_payment_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return short_payment_forecast(read_table(spark, folder, "card_statements"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the inputs.

LOAN_PAYMENT_CALENDAR_SQL = """
WITH y AS (SELECT DISTINCT customer_id, loan_id, year(due_date) AS year FROM loan_payments WHERE due_date IS NOT NULL),
m AS (SELECT customer_id, loan_id, make_date(year, month, 1) AS month FROM y, (SELECT unnest(range(1, 13)) AS month)),
p AS (SELECT customer_id, loan_id, CAST(date_trunc('month', due_date) AS DATE) AS month, bool_or(payment_date > due_date) AS late
      FROM loan_payments GROUP BY ALL)
SELECT m.customer_id, m.loan_id, m.month,
       CASE WHEN p.month IS NULL THEN 'missed' WHEN p.late THEN 'late' ELSE 'on_time' END AS status
FROM m LEFT JOIN p ON p.customer_id = m.customer_id AND p.loan_id = m.loan_id AND p.month = m.month
"""

LOAN_EXPORT_AUDIT_SQL = """
WITH l AS (SELECT customer_id, loan_id, trim(loan_type, ' ' || chr(9) || chr(13) || chr(10)) AS kind,
                  CAST(date_trunc('month', due_date) AS DATE) AS month, payment_date > due_date AS late, amount FROM loan_payments),
k AS (SELECT *, max(amount) OVER (PARTITION BY customer_id, loan_id, kind) AS most FROM l
      WHERE kind IN ('Medical Loan', 'Personal Loan'))
SELECT DISTINCT customer_id, loan_id, kind, month, 'late' AS breach FROM k WHERE late AND kind = 'Personal Loan'
UNION ALL SELECT DISTINCT customer_id, loan_id, kind, month, 'short' FROM k WHERE amount < most
UNION ALL (SELECT DISTINCT customer_id, loan_id, kind, make_date(year(month), i, 1) AS month, 'missing'
           FROM k, (SELECT unnest(range(1, 13)) AS i) WHERE kind = 'Medical Loan'
           EXCEPT SELECT customer_id, loan_id, kind, month, 'missing' FROM k)
"""
