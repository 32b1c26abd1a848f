"""Registry of command-line jobs, grouped by area."""

from reelmill.plans import (
    archive,
    behaviour,
    dashboard,
    delivery,
    discovery,
    end_to_end,
    exports,
    facts,
    insights,
    message_log,
    networks,
    predictions,
    quality,
    recommendations,
    refresh,
    relational,
    sketches,
    star_schema,
    stores,
    tastes,
)
from reelmill.streaming import (
    corrections,
    databases,
    dedup,
    ingest,
    monitors,
    rentals,
    upsert,
)

JOB_GROUPS = {
    "CSV exports": (
        exports.publish_csv_exports,
        delivery.publish_exports_in_chunks,
        exports.export_tables_to_csv,
        exports.load_csv_table,
        exports.csv_file_audit,
        exports.ordered_publish_chunks,
        exports.reload_table,
        exports.republish_table,
        exports.republish_stamped_rentals,
        end_to_end.csv_to_dashboard,
        delivery.audit_delivery,
    ),
    "Ingest": (
        ingest.ingest_all_topics,
        ingest.ingest_current_tables,
        ingest.ingest_rental_topic,
        ingest.demux_catalog_topics,
        ingest.topic_console_monitor,
        databases.ingest_to_relational_tables,
        databases.ingest_to_wide_column_tables,
        dedup.stream_dedup_by_key,
        dedup.stream_dedup_within_watermark,
        dedup.stream_drop_behind_watermark,
        upsert.upsert_rentals,
        corrections.replay_quarantined_messages,
        relational.load_relational_tables,
    ),
    "Live views": (
        monitors.stream_key_counts,
        monitors.stream_topic_throughput,
        monitors.stream_late_messages,
        rentals.stream_category_counts,
        rentals.stream_film_demand,
        rentals.stream_copy_status,
        rentals.stream_customer_visits,
        rentals.stream_checkout_return_match,
    ),
    "Data quality and upkeep": (
        quality.landed_row_counts,
        quality.landed_column_profile,
        quality.constraint_violations,
        quality.orphan_references,
        message_log.decode_topic,
        message_log.decode_film_messages,
        message_log.quarantine_bad_messages,
        message_log.message_schema_drift,
        message_log.topic_partition_audit,
        message_log.reconcile_log_with_tables,
        message_log.compact_topic_log,
        refresh.film_price_history,
        star_schema.rental_star_schema,
        archive.archive_rentals_by_month,
        ingest.merge_small_landing_files,
    ),
    "Recommendations": (
        recommendations.category_recommendations,
        recommendations.top_two_recommendations,
        recommendations.recommendations_preview,
        recommendations.unwatched_candidate_counts,
        recommendations.recommendation_backtest,
        recommendations.recommendation_coverage,
        refresh.refresh_recommendations_from_log,
        relational.recommendations_from_relational_tables,
        dashboard.dashboard_category_pie,
        dashboard.dashboard_rank_bar,
        discovery.actor_recommendations,
        discovery.in_stock_recommendations,
        discovery.also_rented_films,
        discovery.cold_start_similar_films,
        discovery.frequent_film_bundles,
        discovery.approx_similar_customers,
    ),
    "Customers": (
        facts.rental_facts,
        facts.watched_films,
        facts.customer_category_ranks,
        insights.customer_total_counts,
        insights.average_category_count,
        insights.top_category_insights,
        insights.second_category_insights,
        insights.customer_insight_report,
        behaviour.cohort_retention,
        behaviour.customer_value_scores,
        behaviour.category_affinity,
        behaviour.favourite_category_shifts,
        sketches.approx_category_audience,
        sketches.approx_heavy_hitters,
    ),
    "Films and stores": (
        facts.film_rental_counts,
        behaviour.trending_films,
        networks.film_pagerank,
        networks.film_communities,
        networks.cast_components,
        networks.actor_distances,
        stores.revenue_rollup,
        stores.overdue_rentals,
        stores.daily_open_loans,
        stores.stock_utilization,
        stores.double_booked_copies,
        sketches.approx_loan_quantiles,
    ),
    "Models": (
        tastes.learned_film_recommendations,
        tastes.learned_versus_popular,
        tastes.customer_taste_segments,
        tastes.film_category_model,
        predictions.late_return_model,
        predictions.customer_churn_model,
        predictions.category_demand_forecast,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
