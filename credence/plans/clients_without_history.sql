-- Applicants with no row in any client-keyed history table.
SELECT a.SK_ID_CURR, a.TARGET FROM application a WHERE NOT EXISTS (SELECT 1 FROM bureau h WHERE h.SK_ID_CURR = a.SK_ID_CURR)
  AND NOT EXISTS (SELECT 1 FROM previous_application h WHERE h.SK_ID_CURR = a.SK_ID_CURR)
  AND NOT EXISTS (SELECT 1 FROM installments_payments h WHERE h.SK_ID_CURR = a.SK_ID_CURR)
  AND NOT EXISTS (SELECT 1 FROM pos_cash_balance h WHERE h.SK_ID_CURR = a.SK_ID_CURR)
  AND NOT EXISTS (SELECT 1 FROM credit_card_balance h WHERE h.SK_ID_CURR = a.SK_ID_CURR)
