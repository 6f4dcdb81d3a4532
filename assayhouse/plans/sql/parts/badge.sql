CASE WHEN ml_sec_score >= 0.7 THEN 'good' WHEN ml_sec_score >= 0.4 THEN 'medium'
     WHEN ml_sec_score < 0.4 THEN 'weak' END
