"""DuckDB SQL equivalents of the ``notes`` queries."""

from tallyhouse.plans.inputs_sql import NOTES

NET_REVENUE_BY_DAY = f"""WITH {NOTES}
    SELECT strftime(entry_date, '%Y-%m-%d') AS entry_date, count(*) AS volume,
        sum(amount) AS amount, sum(vat) AS vat, sum(amount - vat) AS revenue
    FROM exported GROUP BY ALL"""

VAT_CONSISTENCY_CHECK = """
    WITH charged AS (
        SELECT id_phieugui AS note_id, tong_tien, thue_suat_vat, coalesce(tong_vat, 0) AS vat,
            (tong_cuoc_vnd + coalesce(phu_phi, 0))::DECIMAL(38, 6) AS base
        FROM consignment_notes
        WHERE tong_tien IS NOT NULL AND tong_cuoc_vnd IS NOT NULL AND thue_suat_vat IS NOT NULL)
    SELECT note_id, (vat - round(base * thue_suat_vat * 0.01, 6))::DECIMAL(38, 6) AS vat_gap,
        (tong_tien - base - vat)::DECIMAL(38, 6) AS amount_gap
    FROM charged WHERE abs(vat_gap) > 1 OR abs(amount_gap) > 1"""

LINKED_NOTE_CHAINS = """
    WITH RECURSIVE parents AS (
        SELECT n.id_phieugui AS note_id, min(p.id_phieugui) AS parent_id
        FROM consignment_notes n LEFT JOIN consignment_notes p ON p.ma_phieugui = n.ma_phieu_ketnoi
        GROUP BY ALL),
    descent AS (
        SELECT note_id, note_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
        UNION ALL
        SELECT p.note_id, root_id, depth + 1 FROM descent d JOIN parents p ON parent_id = d.note_id)
    SELECT note_id, root_id, depth,
        nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_notes
    FROM parents LEFT JOIN descent USING (note_id)"""
