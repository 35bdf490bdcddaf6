"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``QUERIES`` lists them for the command line and the tests.
"""

from __future__ import annotations

from basketlab.plans import (coupons, jobs, next_basket, preparation, rankers,
                             tuning)

QUERIES = {
    # loading, cleaning, audits
    "raw_table_load": preparation.raw_table_load,
    "clean_transactions": preparation.clean_transactions,
    "week_split": preparation.week_split,
    "fraction_split": preparation.fraction_split,
    "frequent_products": preparation.frequent_products,
    "clean_catalog": preparation.clean_catalog,
    "campaign_weeks": preparation.campaign_weeks,
    "transaction_audit": preparation.transaction_audit,
    "split_audit": preparation.split_audit,
    "missing_values": preparation.missing_values,
    "referential_integrity": preparation.referential_integrity,
    "contract_violations": preparation.contract_violations,
    # feature tables
    "product_features": preparation.product_features,
    "household_features": preparation.household_features,
    "household_preferences": preparation.household_preferences,
    "promotion_features": preparation.promotion_features,
    "redemption_rate": preparation.redemption_rate,
    "coupon_features": preparation.coupon_features,
    "discount_cost": preparation.discount_cost,
    "promotion_flags": preparation.promotion_flags,
    "weekly_history_refresh": preparation.weekly_history_refresh,
    "live_campaign_response": preparation.live_campaign_response,
    # next basket
    "interaction_edges": next_basket.interaction_edges,
    "evaluation_population": next_basket.evaluation_population,
    "popularity": next_basket.popularity,
    "category_popularity": next_basket.category_popularity,
    "personal_top_frequency": next_basket.personal_top_frequency,
    "decayed_frequency": next_basket.decayed_frequency,
    "item_similarity": next_basket.item_similarity,
    "item_knn": next_basket.item_knn,
    "tifu_knn": next_basket.tifu_knn,
    "upcf": next_basket.upcf,
    "rank_ensemble": next_basket.rank_ensemble,
    "als": next_basket.als,
    "bpr": next_basket.bpr,
    "tifu_knn_grouped": next_basket.tifu_knn_grouped,
    "recall_at_k": next_basket.recall_at_k,
    "ndcg_at_k": next_basket.ndcg_at_k,
    "catalog_coverage": next_basket.catalog_coverage,
    "category_diversity": next_basket.category_diversity,
    "novelty": next_basket.novelty,
    "business_utility": next_basket.business_utility,
    "model_scorecard": next_basket.model_scorecard,
    "candidate_model_search": next_basket.candidate_model_search,
    "rolling_week_backtest": next_basket.rolling_week_backtest,
    # coupon response
    "campaign_events": coupons.campaign_events,
    "response_truth": coupons.response_truth,
    "repurchase_cadence": coupons.repurchase_cadence,
    "campaign_product_signals": coupons.campaign_product_signals,
    "event_candidates": coupons.event_candidates,
    "response_signals": coupons.response_signals,
    "weighted_ranker": coupons.weighted_ranker,
    "minmax_by_event": coupons.minmax_by_event,
    "rank_fusion": coupons.rank_fusion,
    "tail_fusion": coupons.tail_fusion,
    "graded_labels": coupons.graded_labels,
    "training_pairs": coupons.training_pairs,
    "event_metrics": coupons.event_metrics,
    "intra_list_diversity": coupons.intra_list_diversity,
    "event_novelty": coupons.event_novelty,
    "event_utility": coupons.event_utility,
    "split_drift": coupons.split_drift,
    "pool_coverage": coupons.pool_coverage,
    "utility_sensitivity": coupons.utility_sensitivity,
    "event_cohort": coupons.event_cohort,
    "basket_sequences": coupons.basket_sequences,
    "time_product_pairs": coupons.time_product_pairs,
    "sampled_coupon_labels": coupons.sampled_coupon_labels,
    "base_list_ranker": coupons.base_list_ranker,
    "model_lift": coupons.model_lift,
    "promotion_rerank": next_basket.promotion_rerank,
    "ensemble_weight_search": tuning.ensemble_weight_search,
    "signal_weight_search": tuning.signal_weight_search,
    "rerank_grid_search": tuning.rerank_grid_search,
    "tail_keep_search": tuning.tail_keep_search,
    "blend_fusion_search": tuning.blend_fusion_search,
    # learned rankers
    "boosted_ranker": rankers.boosted_ranker,
    "ranker_selection": rankers.ranker_selection,
    "ranker_ensemble": rankers.ranker_ensemble,
    "ranker_objectives": rankers.ranker_objectives,
    "score_blend": rankers.score_blend,
    "neural_ranker": rankers.neural_ranker,
    "category_embedding_ranker": rankers.category_embedding_ranker,
    # whole jobs
    "build_clean_dataset": jobs.build_clean_dataset,
    "next_basket_candidates_job": jobs.next_basket_candidates_job,
    "coupon_response_job": jobs.coupon_response_job,
    "coupon_tail_fusion_job": jobs.coupon_tail_fusion_job,
    "coupon_rerank_job": jobs.coupon_rerank_job,
    "demo_report_build": jobs.demo_report_build,
    "timing_demo_build": jobs.timing_demo_build,
    "feature_table_restart": jobs.feature_table_restart,
}
