"""Declared schemas of the input tables.

Jobs read with these schemas instead of trusting whatever the files carry, so
that a drifting writer fails loudly at the scan rather than deep in a plan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# scorecards: one directed scorecard per row, in the column order of the export.
SCORECARDS_DDL = """
card_id BIGINT, keyed_at TIMESTAMP, iid BIGINT, id INT, gender INT, condtn INT, wave BIGINT,
round INT, position INT, partner INT, pid BIGINT, match INT, int_corr DOUBLE, samerace INT,
age_o DOUBLE, race_o INT, dec_o INT, attr_o DOUBLE, sinc_o DOUBLE, intel_o DOUBLE, fun_o DOUBLE,
amb_o DOUBLE, shar_o DOUBLE, like_o DOUBLE, prob_o DOUBLE, met_o DOUBLE, age DOUBLE, field STRING,
field_cd INT, race INT, imprace DOUBLE, imprelig DOUBLE, goal INT, date DOUBLE, go_out DOUBLE,
career STRING, career_c INT, exphappy DOUBLE,
attr1_1 DOUBLE, sinc1_1 DOUBLE, intel1_1 DOUBLE, fun1_1 DOUBLE, amb1_1 DOUBLE, shar1_1 DOUBLE,
attr2_1 DOUBLE, sinc2_1 DOUBLE, intel2_1 DOUBLE, fun2_1 DOUBLE, amb2_1 DOUBLE, shar2_1 DOUBLE,
attr3_1 DOUBLE, sinc3_1 DOUBLE, intel3_1 DOUBLE, fun3_1 DOUBLE, amb3_1 DOUBLE,
dec INT, attr DOUBLE, sinc DOUBLE, intel DOUBLE, fun DOUBLE, amb DOUBLE, shar DOUBLE, like DOUBLE,
prob DOUBLE, met DOUBLE,
attr1_s DOUBLE, sinc1_s DOUBLE, intel1_s DOUBLE, fun1_s DOUBLE, amb1_s DOUBLE, shar1_s DOUBLE,
attr3_s DOUBLE, sinc3_s DOUBLE, intel3_s DOUBLE, fun3_s DOUBLE, amb3_s DOUBLE,
satis_2 DOUBLE, length DOUBLE, numdat_2 DOUBLE,
attr1_2 DOUBLE, sinc1_2 DOUBLE, intel1_2 DOUBLE, fun1_2 DOUBLE, amb1_2 DOUBLE, shar1_2 DOUBLE,
attr3_2 DOUBLE, sinc3_2 DOUBLE, intel3_2 DOUBLE, fun3_2 DOUBLE, amb3_2 DOUBLE
"""

# waves: one row per version of an event record.
WAVES_DDL = """
wave BIGINT, event_date DATE, condtn INT, city STRING, venue STRING, max_dates INT,
n_signed_up INT, notes STRING, updated_at TIMESTAMP
"""

# followups: one row per submitted follow-up survey.
FOLLOWUPS_DDL = """
response_id BIGINT, iid BIGINT, wave BIGINT, submitted_at TIMESTAMP, you_call INT, them_cal INT,
date_3 INT, numdate3 INT, num_in_3 INT,
attr1_3 DOUBLE, sinc1_3 DOUBLE, intel1_3 DOUBLE, fun1_3 DOUBLE, amb1_3 DOUBLE, shar1_3 DOUBLE,
attr3_3 DOUBLE, sinc3_3 DOUBLE, intel3_3 DOUBLE, fun3_3 DOUBLE, amb3_3 DOUBLE, comments STRING
"""

# codebook: labels of coded columns.
CODEBOOK_DDL = "code_set STRING, code INT, label STRING"

DDL = {
    "scorecards": SCORECARDS_DDL,
    "waves": WAVES_DDL,
    "followups": FOLLOWUPS_DDL,
    "codebook": CODEBOOK_DDL,
}


def schema_of(table: str) -> StructType:
    """The declared :class:`StructType` of ``table``."""
    return StructType.fromDDL(" ".join(DDL[table].split()))


# The six rated attributes, in the order the rating sheets list them.
TRAITS = ("attr", "sinc", "intel", "fun", "amb", "shar")
# The five self-rated attributes (sign-up sheet has no shared-interests self-rating).
SELF_TRAITS = ("attr", "sinc", "intel", "fun", "amb")
# Ratings given after a date, used for the interaction score.
RATINGS = ("attr", "sinc", "intel", "fun", "amb", "shar", "like")
