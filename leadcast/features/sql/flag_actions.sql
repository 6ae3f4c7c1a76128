SELECT
    row_no,
    session_id,
    -- The event_action values that count as a conversion.
    CASE WHEN event_action IN (
        'sub_car_claim_click', 'sub_car_claim_submit_click', 'sub_open_dialog_click',
        'sub_custom_question_submit_click', 'sub_call_number_click', 'sub_callback_submit_click',
        'sub_submit_success', 'sub_car_request_submit_click'
    ) THEN 1 ELSE 0 END AS is_action
FROM hits
