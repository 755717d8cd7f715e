"""What happens to patients: returns after a discharge, and lab results around the start of a drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinispark.operators.compose import first_per_key


def readmissions(admissions: DataFrame, within_days: int = 30) -> DataFrame:
    """Per discharge the patient's next stay, the days until it, and whether it began within ``within_days``.

    The next stay is the earliest one admitted at or after the discharge (ties:
    smallest id), so stays that began before it are passed over.  Only the first
    row of an admission id counts.  Discharges and stays of a patient are put in
    one order and read backwards once, instead of being joined in pairs.
    """
    stays = first_per_key(admissions, "admission_id").select("admission_id", "patient_id", "admit_time", "discharge_time")
    admitted = Window.partitionBy("patient_id").orderBy("admit_time", "admission_id")
    stay = F.struct("admit_time", "admission_id")
    # A stay of no length could be its own next one; each stay therefore brings the one after it.
    stays = stays.select("*", stay.alias("stay"), F.lead(stay).over(admitted).alias("following"))
    points = stays.select("patient_id", "admission_id", F.inline(F.array(
        F.struct(F.col("admit_time").alias("time"), F.lit(1).alias("is_stay"), "stay", "following"),
        F.struct(F.col("discharge_time").alias("time"), F.lit(0).alias("is_stay"), F.lit(None).alias("stay"),
                 F.lit(None).alias("following"))))).where("time is not null")
    backwards = (Window.partitionBy("patient_id")
                 .orderBy(F.desc("time"), F.desc("is_stay"), F.desc("stay"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = F.last(F.when(F.col("is_stay") == 1, F.struct("stay", "following")), ignorenulls=True).over(backwards)
    found = points.select("*", seen.alias("seen")).where("is_stay = 0")
    own = F.col("seen.stay.admission_id") == F.col("admission_id")
    found = found.withColumn("next", F.when(own, F.col("seen.following")).otherwise(F.col("seen.stay")))
    wait = F.col("next.admit_time") - F.col("time")
    return found.select("admission_id", "patient_id", F.col("next.admission_id").alias("next_admission_id"),
                        F.extract(F.lit("DAY"), wait).cast("int").alias("days"),
                        F.coalesce(wait <= F.make_dt_interval(F.lit(within_days)), F.lit(False)).alias("readmitted"))


def lab_change_after_drug(labs: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per drug, lab item and unit: mean result before and after the drug's first order, over all admissions.

    An admission counts if it has a result earlier than the start and one at or
    after it; the nearest of each is taken (the smallest of several at one time).
    Drugs compare in lower case; an empty unit is none.  Results and starts are
    put in one order per admission and item, so results are never paired with drugs.
    """
    item = ["admission_id", "lab_item_id", "unit"]
    results = (labs.where("observation_time is not null and valuenum is not null")
               .withColumn("unit", F.nullif("unit", F.lit("")))
               .groupBy(*item, F.col("observation_time").alias("time")).agg(F.min("valuenum").alias("value")))
    starts = (prescriptions.where("med_start_time is not null")
              .groupBy("admission_id", F.lower("drug").alias("drug")).agg(F.min("med_start_time").alias("time")))
    marks = results.select(*item).distinct().join(starts, "admission_id")
    points = results.withColumn("drug", F.lit(None).cast("string")).unionByName(
        marks.withColumn("value", F.lit(None).cast("double")))
    # At one time starts come before results: forwards they see earlier results, backwards those at or after them.
    forwards = Window.partitionBy(*item).orderBy("time", F.desc(F.col("drug").isNotNull()))
    backwards = Window.partitionBy(*item).orderBy(F.desc("time"), F.col("drug").isNotNull())
    nearest = {name: F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
               for name, w in (("before", forwards), ("after", backwards))}
    cases = points.withColumns(nearest).where("drug is not null and before is not null and after is not null")
    return cases.groupBy("drug", "lab_item_id", "unit").agg(
        F.count(F.lit(1)).alias("n_admissions"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") > F.col("before")).alias("n_raised"),
        F.count_if(F.col("after") < F.col("before")).alias("n_lowered"))
