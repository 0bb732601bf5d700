"""What the published tables and their columns hold, written into the catalog whichever
job publishes the table."""

_MASTER = {
    "vehicle_id": "stock unit (primary key)", "vehicle_key": "vehicle model; several units can share it",
    "vehicle_name": "maker and model name", "body_type": "kind of body, such as SUV or sedan", "model_year": "year built",
    "mileage_km": "kilometres driven", "price": "yen; null when not priced yet", "fuel_type": "fuel or drive",
    "image_path": "picture of the unit", "description": "sales text",
    "store_id": "store (primary key)", "store_name": "store name, unique; the sales ledger refers to it",
    "region": "sales region", "prefecture": "prefecture of the store", "city": "city of the store",
    "latitude": "degrees north", "longitude": "degrees east",
}

TABLE_NOTES = {
    "sv_customers": ("Typed customers, one row per CRM opportunity", {
        "sf_opportunity_id": "CRM deal id (primary key)",
        "customer_id": "customer id; one customer can own several deals",
        "budget_max": "upper budget in yen",
        "created_date": "deal creation date; null when the raw text was empty or impossible",
        "stage": "lead, contacted, visit_scheduled, test_drive, negotiation, won or lost"}),
    "sv_customer_date_rejects": ("Opportunity dates that did not parse, with the raw text", {}),
    "sv_interactions": ("Visits, chat conversations and calls as one interaction history", {
        "interaction_id": "transcript, conversation or call id (primary key)",
        "customer_id": "customer of the opportunity; null when unknown",
        "duration_minutes": "visit minutes, or call seconds as whole minutes"}),
    "sv_interaction_reference_errors": ("Interactions whose opportunity is not in the customers table", {}),
    "sv_web_browsing_behavior": ("Web browsing summary per opportunity", {
        "primary_device": "most frequent device, ties to the smallest name"}),
    "sv_web_behavior_reference_errors": ("Browsing summaries whose opportunity is not in the customers table", {}),
    "sv_sales_results": ("Sales ledger, one row per deal outcome, with store location", {
        "sale_price": "yen; 0 unless won", "outcome": "won, lost or in_progress"}),
    "sv_vehicle_inventory": ("Stock units for sale", _MASTER),
    "sv_stores": ("Store master", _MASTER),
    "gd_customer_insights": ("Customer insights, one row per customer", {
        "source": "model or template", "processed_at": "run that wrote the row"}),
    "gd_recommendations": ("Top three vehicle recommendations per customer", {
        "is_fallback": "cheapest units offered because none fit", "generated_at": "run that wrote the row"}),
    "gd_store_daily_activity": ("Store-by-day funnel per vehicle category", {
        "test_drives": "floor(inquiries * 0.7)", "quotes_sent": "floor(inquiries * 0.5)"}),
}
