-- uses: predict_sessions
SELECT * FROM predict_sessions
