-- uses: predict_sessions, attach_label
SELECT attach_label.*, prediction FROM attach_label JOIN predict_sessions USING (row_no)
