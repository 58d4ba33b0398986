"""Explicit schemas for the input tables. Nothing is inferred, so schema drift in an export fails early."""

WEB_EVENTS_SCHEMA = """
    event_date string,
    event_timestamp bigint,
    event_name string,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, float_value: double, double_value: double>
    >>,
    event_server_timestamp_offset bigint,
    user_id string,
    user_pseudo_id string,
    user_first_touch_timestamp bigint,
    device struct<category: string, operating_system: string, web_info: struct<browser: string>>,
    geo struct<country: string, city: string>,
    traffic_source struct<medium: string, name: string, source: string>,
    platform string,
    ecommerce struct<
        total_item_quantity: bigint, purchase_revenue: double, refund_value: double, unique_items: bigint,
        transaction_id: string
    >,
    items array<struct<
        item_id: string, item_name: string, item_category: string, price: double, quantity: bigint,
        item_revenue: double
    >>
"""

TRAFFIC_MEASURES_SCHEMA = """
    users bigint, new_users bigint, sessions bigint, engaged_sessions bigint, sessions_with_product_view bigint,
    sessions_with_add_to_cart bigint, sessions_with_checkout bigint, converting_sessions bigint,
    transactions bigint, revenue double
"""

WEEKLY_SEGMENTS_SCHEMA = f"week_start date, dimension string, dimension_value string, days_in_data bigint, {TRAFFIC_MEASURES_SCHEMA}"

BRIEF_REPLIES_SCHEMA = """
    reply_id bigint, payload_id bigint, model string, run_no int, attempt int, replied_at timestamp_ntz,
    raw_text string, latency_s double, prompt_tokens int, completion_tokens int
"""

INPUT_SCHEMAS = {
    "web_events": WEB_EVENTS_SCHEMA,
    "event_lines": "line_id bigint, shard string, raw_line string",
    "property_weeks": f"property_id bigint, {WEEKLY_SEGMENTS_SCHEMA}",
    "saved_payloads": "payload_id bigint, site_id bigint, week_start date, payload_json string",
    "brief_replies": BRIEF_REPLIES_SCHEMA,
    "lookup_requests": """
        request_id bigint, site_id bigint, requested_at timestamp_ntz, tool string, week_text string,
        severity string, dimension string, direction string
    """,
    "assistant_turns": """
        turn_id bigint, site_id bigint, asked_at timestamp_ntz, selected_week string, question string,
        plan_text string, answer_texts array<string>
    """,
    "retail_calendar": "calendar_date date, occasion string",
    "field_notes": "field_path string, meaning string, used_for string",
}
