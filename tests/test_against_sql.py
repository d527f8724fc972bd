"""Check every exact batch job against its reference SQL on realistic, messy and empty catalogs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from catalog_press.plans.capacity import growth, layouts, sizes, stewardship
from catalog_press.plans.capacity import plain_sql as capacity_sql
from catalog_press.plans.discovery import (
    dictionary,
    documentation,
    facets,
    search,
    sensitive,
)
from catalog_press.plans.discovery import plain_sql as discovery_sql
from catalog_press.plans.history import change_feed, current, drift, periods, renames
from catalog_press.plans.history import plain_sql as history_sql
from catalog_press.plans.publishing import (
    backfill,
    carry_forward,
    daily,
    quarantine,
    reconcile,
    steps,
)
from catalog_press.plans.publishing import plain_sql as publishing_sql
from catalog_press.plans.quality import counts, engines, fields, ids, parents
from catalog_press.plans.quality import plain_sql as quality_sql
from catalog_press.plans.relations import likeness, mirrors, references
from catalog_press.plans.relations import plain_sql as relations_sql
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

EXPECTED_SQL = {
    daily.daily_catalog: publishing_sql.DAILY_CATALOG_SQL,
    daily.database_documents: publishing_sql.DATABASE_DOCUMENTS_SQL,
    daily.table_documents: publishing_sql.TABLE_DOCUMENTS_SQL,
    daily.column_documents: publishing_sql.COLUMN_DOCUMENTS_SQL,
    daily.table_column_lists: publishing_sql.TABLE_COLUMN_LISTS_SQL,
    backfill.backfill_catalog: publishing_sql.CATALOG_OF_ALL_DAYS_SQL,
    quarantine.publish_with_quarantine: publishing_sql.PUBLISH_WITH_QUARANTINE_SQL,
    carry_forward.publish_with_carry_forward: publishing_sql.PUBLISH_WITH_CARRY_FORWARD_SQL,
    reconcile.document_differences: publishing_sql.DOCUMENT_DIFFERENCES_SQL,
    steps.scan_databases: publishing_sql.SCAN_DATABASES_SQL,
    steps.scan_tables: publishing_sql.SCAN_TABLES_SQL,
    steps.scan_columns: publishing_sql.SCAN_COLUMNS_SQL,
    steps.resources_of_day: publishing_sql.RESOURCES_OF_DAY_SQL,
    steps.stamped_resources: publishing_sql.STAMPED_RESOURCES_SQL,
    steps.columns_as_text: publishing_sql.COLUMNS_AS_TEXT_SQL,
    steps.tables_as_text: publishing_sql.TABLES_AS_TEXT_SQL,
    steps.column_positions: publishing_sql.COLUMN_POSITIONS_SQL,
    steps.table_spaces: publishing_sql.TABLE_SPACES_SQL,
    steps.resource_tags: publishing_sql.RESOURCE_TAGS_SQL,
    steps.described_columns: publishing_sql.DESCRIBED_COLUMNS_SQL,
    steps.column_lists: publishing_sql.COLUMN_LISTS_SQL,
    steps.partition_lists: publishing_sql.PARTITION_LISTS_SQL,
    steps.lists_as_json: publishing_sql.LISTS_AS_JSON_SQL,
    steps.tables_with_lists: publishing_sql.TABLES_WITH_LISTS_SQL,
    steps.tables_with_default_lists: publishing_sql.TABLES_WITH_DEFAULT_LISTS_SQL,
    steps.resource_headers: publishing_sql.RESOURCE_HEADERS_SQL,
    steps.unpublished_day: publishing_sql.DAILY_CATALOG_SQL,
    steps.written_day: publishing_sql.DAILY_CATALOG_SQL,
    steps.registered_day: publishing_sql.ROWS_PER_RESOURCE_TYPE_SQL,
    current.current_catalog_upsert: history_sql.CURRENT_CATALOG_SQL,
    change_feed.catalog_change_feed: history_sql.CATALOG_CHANGE_FEED_SQL,
    periods.table_history: history_sql.TABLE_HISTORY_SQL,
    periods.snapshot_gaps: history_sql.SNAPSHOT_GAPS_SQL,
    drift.schema_drift: history_sql.SCHEMA_DRIFT_SQL,
    drift.renamed_columns: history_sql.RENAMED_COLUMNS_SQL,
    renames.renamed_tables: history_sql.RENAMED_TABLES_SQL,
    counts.column_count_audit: quality_sql.COLUMN_COUNT_AUDIT_SQL,
    counts.table_count_audit: quality_sql.TABLE_COUNT_AUDIT_SQL,
    counts.delivery_volume_alerts: quality_sql.DELIVERY_VOLUME_ALERTS_SQL,
    ids.duplicate_ids: quality_sql.DUPLICATE_IDS_SQL,
    ids.id_hash_audit: quality_sql.ID_HASH_AUDIT_SQL,
    parents.orphan_columns: quality_sql.ORPHAN_COLUMNS_SQL,
    parents.parent_conflicts: quality_sql.PARENT_CONFLICTS_SQL,
    engines.ordinal_audit: quality_sql.ORDINAL_AUDIT_SQL,
    engines.engine_field_coverage: quality_sql.ENGINE_FIELD_COVERAGE_SQL,
    fields.separator_hazards: quality_sql.SEPARATOR_HAZARDS_SQL,
    fields.field_profile: quality_sql.FIELD_PROFILE_SQL,
    search.search_index: discovery_sql.SEARCH_INDEX_SQL,
    search.keyword_search: discovery_sql.KEYWORD_SEARCH_SQL,
    facets.facet_counts: discovery_sql.FACET_COUNTS_SQL,
    dictionary.column_dictionary: discovery_sql.COLUMN_DICTIONARY_SQL,
    documentation.documentation_coverage: discovery_sql.DOCUMENTATION_COVERAGE_SQL,
    documentation.suggest_column_comments: discovery_sql.SUGGEST_COLUMN_COMMENTS_SQL,
    sensitive.sensitive_columns: discovery_sql.SENSITIVE_COLUMNS_SQL,
    sizes.storage_rollup: capacity_sql.STORAGE_ROLLUP_SQL,
    sizes.largest_tables: capacity_sql.LARGEST_TABLES_SQL,
    growth.storage_growth: capacity_sql.STORAGE_GROWTH_SQL,
    growth.storage_forecast: capacity_sql.STORAGE_FORECAST_SQL,
    stewardship.stale_tables: capacity_sql.STALE_TABLES_SQL,
    stewardship.owner_portfolio: capacity_sql.OWNER_PORTFOLIO_SQL,
    layouts.partition_layouts: capacity_sql.PARTITION_LAYOUTS_SQL,
    layouts.shard_groups: capacity_sql.SHARD_GROUPS_SQL,
    likeness.identical_schemas: relations_sql.IDENTICAL_SCHEMAS_SQL,
    likeness.similar_tables: relations_sql.SIMILAR_TABLES_SQL,
    likeness.schema_families: relations_sql.SCHEMA_FAMILIES_SQL,
    mirrors.mirror_schema_check: relations_sql.MIRROR_SCHEMA_CHECK_SQL,
    references.inferred_references: relations_sql.INFERRED_REFERENCES_SQL,
    references.table_reference_rank: relations_sql.TABLE_REFERENCE_RANK_SQL,
    references.offline_impact: relations_sql.OFFLINE_IMPACT_SQL,
    references.key_type_mismatches: relations_sql.KEY_TYPE_MISMATCHES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, catalogs):
    """Submit all selected cases to a thread pool, since query planning dominates runtime on small inputs."""

    def run_comparison(job, catalog_name):
        session = spark.newSession()
        for name, value in (
            LARGE_SCALE_CONF.items() if catalog_name.endswith("as_if_huge") else ()
        ):
            session.conf.set(name, value)
        folder = catalogs[catalog_name]
        assert_matches_sql(job(session, folder), EXPECTED_SQL[job], folder)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "catalog_name", ["sample", "messy", "messy_as_if_huge", "empty"]
)
@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, comparisons, job, catalog_name):
    comparisons[request.node.name].result()
