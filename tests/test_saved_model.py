"""Scores from a saved model equal those of the fitted one."""

import pytest

from tidemark.plans import jobs
from tidemark.plans import queries as Q
from tidemark.plans.queries import folder_output


def test_saved_model_scores_every_row_like_the_fitted_one(spark, small_dir):
    saved = {(r.company_id, r.week_start): r for r in Q.score_with_saved_model(spark, small_dir).collect()}
    published = spark.read.parquet(folder_output(spark, small_dir, "tables", "published_scores")).collect()
    assert published
    for row in published:
        score = saved[row.company_id, row.week_start]
        assert score.ml_bad_outcome_probability_8w == row.ml_bad_outcome_probability_8w
        assert (score.capital_ready_score, score.final_tier) == (row.capital_ready_score, row.final_tier)
    fitted = Q.predict_risk(spark, small_dir).collect()
    assert len(fitted) == len(saved)
    for row in fitted:
        assert saved[row.company_id, row.week_start].ml_bad_outcome_probability_8w == pytest.approx(row.ml_bad_outcome_probability_8w, abs=1e-6)

    model, scores = folder_output(spark, small_dir, "models", "risk_8w"), folder_output(spark, small_dir, "tables", "unused_scores")
    panel = jobs.read_panel(spark, folder_output(spark, small_dir, "tables", "scoring_panel"))
    with pytest.raises(ValueError, match="champion_user_rate"):
        jobs.score_with_saved_model(spark, panel.drop("champion_user_rate"), model, scores)
    unknown = jobs.score_with_saved_model(spark, panel.limit(1).withColumn("company_segment", jobs.F.lit("unseen")), model, scores)
    assert 0 < unknown.first().ml_bad_outcome_probability_8w < 1
