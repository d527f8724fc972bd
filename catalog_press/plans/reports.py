"""Registry of read-only snapshot report jobs, keyed by name."""

from catalog_press.plans.capacity import growth, layouts, sizes, stewardship
from catalog_press.plans.discovery import (
    dictionary,
    documentation,
    facets,
    nested_fields,
    sensitive,
)
from catalog_press.plans.history import drift, periods, renames
from catalog_press.plans.learning import synonyms, topics
from catalog_press.plans.publishing import daily, reconcile, steps
from catalog_press.plans.quality import counts, engines, fields, ids, parents
from catalog_press.plans.relations import likeness, mirrors, references

REPORTS = {
    job.__name__: job
    for job in (
        steps.unpublished_day,
        daily.database_documents,
        daily.table_documents,
        daily.column_documents,
        daily.table_column_lists,
        reconcile.document_differences,
        periods.snapshot_gaps,
        drift.schema_drift,
        drift.renamed_columns,
        renames.renamed_tables,
        counts.column_count_audit,
        counts.table_count_audit,
        counts.delivery_volume_alerts,
        ids.duplicate_ids,
        ids.id_hash_audit,
        parents.orphan_columns,
        parents.parent_conflicts,
        engines.ordinal_audit,
        engines.engine_field_coverage,
        fields.separator_hazards,
        fields.field_profile,
        facets.facet_counts,
        dictionary.column_dictionary,
        dictionary.approx_common_column_names,
        documentation.documentation_coverage,
        documentation.suggest_column_comments,
        sensitive.sensitive_columns,
        nested_fields.nested_type_fields,
        sizes.storage_rollup,
        sizes.largest_tables,
        sizes.approx_size_quantiles,
        growth.storage_growth,
        growth.storage_forecast,
        stewardship.stale_tables,
        stewardship.owner_portfolio,
        layouts.partition_layouts,
        layouts.shard_groups,
        likeness.identical_schemas,
        likeness.similar_tables,
        likeness.schema_families,
        mirrors.mirror_schema_check,
        references.inferred_references,
        references.table_reference_rank,
        references.offline_impact,
        references.key_type_mismatches,
        topics.table_topics,
        synonyms.column_synonyms,
    )
}
