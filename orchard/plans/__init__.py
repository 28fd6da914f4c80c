"""The jobs, one module per domain: shop clickstream (`shop`), advertising
(`ads`), web logs (`weblogs`), the event bus (`events`), change-data capture
(`cdc`), pump telemetry (`sensors`), recommendation (`recs`), graphs and
patterns (`graphs`), news text (`news`) and model comparisons (`models`).
Each job is a function of (spark, tables_folder, **parameters)."""
