SELECT feedbackid, orderid, feedback_score AS feedbackscore,
       feedback_form_sent_date AS feedbackformsentdate, feedback_answer_date AS feedbackanswerdate
FROM current_feedback
