"""Audit past loads using captured bulk requests and their replies.

``requests`` DataFrames have the columns ``request_id``, ``run_id``, ``resend_of``, ``created_at``,
``url_path`` and ``body``.

``attempts`` DataFrames have the columns ``request_id``, ``attempt_no``, ``sent_at``,
``node_address``, ``elapsed_ms``, ``http_status`` (null on timeout) and ``reply``. They may contain
duplicate rows.
"""
