"""cohortflow: high-school graduate cohort outcomes on Apache Spark.

The package turns a college student-records extract (credentials, student
records, class registrations, fee exemptions, objectives, term GPAs, state
submissions, placement tests and aid applications) into a per-graduate
outcomes report, plus the summaries, diagnostics, streaming and incremental
jobs built around it.  Every stage is a DataFrame transformation, so Spark's
optimizer plans the whole report as one lazy query.
"""

from cohortflow.spec import CohortSpec

__all__ = ["CohortSpec"]
