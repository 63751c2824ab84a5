import math

import pytest
from pyspark.sql.functions import lit

from riskflow.functions.statistics import student_t_two_sided_p_value


@pytest.mark.parametrize("t_value", [0.0, 0.005, -1.0, 1.99, 2.0, 6.0])
def test_student_t_p_value_matches_normal_distribution_for_large_samples(
    spark, t_value
):
    (p_value,) = (
        spark.range(1)
        .select(student_t_two_sided_p_value(lit(t_value), lit(10**11)))
        .first()
    )
    assert p_value == pytest.approx(math.erfc(abs(t_value) / math.sqrt(2)), rel=2e-6)
