"""Declared schemas of the lending and outreach tables.

Reading with a declared schema skips footer inference on every open and
pins the types the jobs rely on (money as DECIMAL(18,2), balances as
DECIMAL(17,6), timestamps as UTC instants).
"""

from __future__ import annotations

# DDL text per table; DataFrameReader.schema and DataStreamReader.schema take it as is.
SCHEMAS = {
    "user_account": "id bigint, mobile_no string, app_name string, channel string, is_app_frozen boolean, "
                    "credit_max decimal(18,2), created_at timestamp",
    "user_identity": "id bigint, user_id bigint, app_name string, full_name string, id_number string, "
                     "birth_date date, created_at timestamp",
    "user_detail": "detail_id bigint, user_id bigint, section string, "
                   "profile struct<gender: string, education: string, address: string>, "
                   "job struct<company: string, position: string, monthly_income: decimal(18,2)>, "
                   "bankcard struct<bank_name: string, card_no: string>, "
                   "contact struct<relation: string, contact_name: string, contact_phone: string>, "
                   "updated_at timestamp",
    "application": "id bigint, user_id bigint, app_name string, status int, is_human boolean, created_at timestamp",
    "bill": "id bigint, application_id bigint, user_id bigint, app_name string, is_first_success_loan boolean, "
            "created_at timestamp",
    "bill_sub": "id bigint, bill_id bigint, user_id bigint, stage_num int, principal decimal(18,2), "
                "interest decimal(18,2), late_fee decimal(18,2), principal_paid decimal(18,2), "
                "interest_paid decimal(18,2), late_fee_paid decimal(18,2), overdue_days int, created_at timestamp, "
                "due_at timestamp, origin_due_at timestamp, finished_at timestamp, updated_at timestamp",
    "remittance": "id bigint, application_id bigint, user_id bigint, amount decimal(18,2), status int, "
                  "created_at timestamp",
    "repayment_history": "id bigint, user_id bigint, bill_id bigint, bill_sub_id bigint, amount decimal(18,2), "
                         "history_type int, created_at timestamp",
    "login_log": "id bigint, user_id bigint, mobile_no string, ip string, device string, updated_at timestamp",
    "sendmessage_log": "id bigint, phone_number string, content string, statu string, op_id bigint, "
                       "created_at timestamp",
    "balance_reading": "reading_id bigint, supplier string, account_id bigint, currency string, "
                       "themoment timestamp, balance decimal(17,6), created_at timestamp",
    "landed_line": "line_id bigint, file_name string, file_kind string, line_no int, line string, "
                   "landed_at timestamp",
    "collector_assignment": "assignment_id bigint, bill_sub_id bigint, collector_id bigint, assigned_at timestamp",
}
